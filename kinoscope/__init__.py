"""kinoscope: rating analytics on Spark.

Ingests movie-rating data, profiles it, draws repeatable stratified
hold-outs and cross-validation folds, fits additive models of week,
release-year, item and user effects (shrunk or LOESS-smoothed), tunes
them by batched cross-validation and reports RMSE. Every step is a
DataFrame job, so the same code runs on a laptop and on a cluster.
"""

__all__ = ["session"]
