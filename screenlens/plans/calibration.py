"""Recalibrate a saved model on labelled screenings and score new requests with the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlens.operators.calibration import fit_curve, squared_errors
from screenlens.operators.dependence import check_trees
from screenlens.operators.saved_models import load_saved_model
from screenlens.plans.fixed_models import split_rows
from screenlens.plans.scoring import scored_requests
from screenlens.schema import LABEL
from screenlens.session import new_version, publish, work_dir


def calibrate_requests(spark: SparkSession, data_dir: str, model: str = "fixed_linear") -> DataFrame:
    """(request_id, model, p1, calibrated_p1) of every distinct request.

    The curve is fitted on the train rows alone. It is published together with the errors of raw and
    calibrated scores on the test rows, for later scoring.
    """
    m = load_saved_model(spark, data_dir, model)
    check_trees(m)
    rows = split_rows(spark, data_dir).select("split", F.col(LABEL).alias("label"), F.round(m.p1(), 9).alias("p"))
    curve = fit_curve(rows.where(F.col("split") == "train"))
    out = new_version(work_dir(spark, f"calibration-{model}", data_dir))
    curve.write().save(f"{out}/curve")
    squared_errors(curve.transform(rows.where(F.col("split") == "test"))).write.parquet(f"{out}/errors")
    publish(spark, out)
    requests = scored_requests(spark, data_dir, model).withColumn("p", F.round("p1", 9))
    return curve.transform(requests).select("request_id", "model", "p1", "calibrated_p1")
