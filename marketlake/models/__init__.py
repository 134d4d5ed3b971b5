"""Models fitted to the quote history: forecasts, clusters, factors and anomaly scores."""
