"""Cluster coins by volatility and turnover."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import if_positive_finite, is_finite
from marketlake.operators.series import SERIES_KEYS, hourly_closes, with_log_return
from marketlake.sources.scratch import materialize

FEATURES = ["log_move", "log_turnover"]


def behaviour_features(silver: DataFrame, min_returns: int = 24) -> DataFrame:
    """Compute each series' log mean absolute hourly return and log mean turnover (volume / cap)."""
    turnover = if_positive_finite("total_volume") / if_positive_finite("market_cap")
    closes = hourly_closes(
        silver,
        F.sum(turnover).alias("turnover_sum"),
        F.count(turnover).alias("turnover_count"),
    )
    mean_turnover = F.try_divide(F.sum("turnover_sum"), F.sum("turnover_count"))
    return (
        with_log_return(closes)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("log_return").alias("returns"),
            F.ln(F.avg(F.abs("log_return"))).alias("log_move"),
            F.ln(mean_turnover).alias("log_turnover"),
        )
        .filter(F.col("returns") >= min_returns)
        .filter(is_finite("log_move") & is_finite("log_turnover"))
        .drop("returns")
    )


def behaviour_clusters(
    silver: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Run k-means on the standardised features. `cluster_id` increases with cluster volatility."""
    features_df = materialize(behaviour_features(silver))
    means, stddevs = features_df.agg(
        F.array(*map(F.avg, FEATURES)), F.array(*map(F.stddev_pop, FEATURES))
    ).first()
    if not any(stddevs):
        return features_df.withColumn("cluster_id", F.lit(0))

    standardised = (
        (F.col(name) - mean) / (stddev or 1.0)
        for name, mean, stddev in zip(FEATURES, means, stddevs)
    )
    vectors = features_df.withColumn(
        "features", array_to_vector(F.array(*standardised))
    )
    model = KMeans(k=num_clusters, seed=seed, initSteps=5, maxIter=100).fit(vectors)
    sort_keys = [
        (centre[0], label) for label, centre in enumerate(model.clusterCenters())
    ]
    rank_by_label = F.lit([sorted(sort_keys).index(key) for key in sort_keys])
    return model.transform(vectors).select(
        *features_df.columns, F.get(rank_by_label, "prediction").alias("cluster_id")
    )
