"""screenlens: explainable binary classification of diabetes-screening tables on Spark.

The package profiles and cleans labelled screening records, splits them by class,
imputes and standardises them from train statistics only, trains and compares
classifiers, reports how well they do, and explains each prediction with Shapley
values and local surrogate models.  Every operator takes and returns Spark
DataFrames, so the work runs on executors and scales with the cluster.
"""

from screenlens.schema import FEATURES, LABEL, SENTINEL_FEATURES

__all__ = ["FEATURES", "LABEL", "SENTINEL_FEATURES"]
