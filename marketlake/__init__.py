"""A Bronze, Silver and Gold data lake for polled market quotes, built on PySpark."""

__version__ = "0.1.0"
