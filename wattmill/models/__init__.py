"""Machine learning models. Features are built with Spark aggregations and window functions; MLlib handles fitting."""
