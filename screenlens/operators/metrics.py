"""Classification metrics from (label, prediction) rows, grouped by model or any key.

Everything is computed from counts in one aggregation; a zero denominator gives 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenlens.functions.columns import safe_div
from screenlens.operators.statistics import running_totals


def binary_metrics(pred: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """tp, fp, fn, tn and accuracy, precision, recall, F1 of class 1 per group."""
    lab, prd = F.col("label"), F.col("prediction")
    counts = pred.groupBy(*by).agg(
        F.count_if((lab == 1) & (prd == 1)).cast("long").alias("tp"),
        F.count_if((lab != 1) & (prd == 1)).cast("long").alias("fp"),
        F.count_if((lab == 1) & (prd != 1)).cast("long").alias("fn"),
        F.count_if((lab != 1) & (prd != 1)).cast("long").alias("tn"),
    )
    return with_rates(counts)


def with_rates(counts: DataFrame) -> DataFrame:
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return counts.withColumns(
        {
            "accuracy": safe_div(tp + tn, tp + fp + fn + tn),
            "precision": safe_div(tp, tp + fp),
            "recall": safe_div(tp, tp + fn),
            "f1_score": safe_div(F.lit(2) * tp, F.lit(2) * tp + fp + fn),
        }
    )


def confusion_matrix(pred: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """Counts per group and (label, prediction) over the group's classes, zero cells included.

    The classes of a group are the sorted union of its labels and predictions; the
    class grid is tiny (classes squared per group) and joined to the counts.
    """
    by = list(by)
    counts = pred.groupBy(*by, "label", "prediction").agg(F.count("*").alias("n"))
    classes = (
        counts.select(*by, F.col("label").alias("c"))
        .unionByName(counts.select(*by, F.col("prediction").alias("c")))
        .distinct()
    )
    grid = classes.withColumnRenamed("c", "label").join(classes.withColumnRenamed("c", "prediction"), by)
    out = grid.join(counts, [*by, "label", "prediction"], "left")
    return out.select(
        *by,
        F.col("label").cast("int").alias("label"),
        F.col("prediction").cast("int").alias("prediction"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def classification_report(cm: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """Per group and class: precision, recall, F1 and support (a double), from a confusion matrix."""
    by = list(by)
    diag = cm.where(F.col("label") == F.col("prediction")).select(*by, F.col("label").alias("class"), F.col("n").alias("hit"))
    predicted = cm.groupBy(*by, F.col("prediction").alias("class")).agg(F.sum("n").alias("predicted"))
    true = cm.groupBy(*by, F.col("label").alias("class")).agg(F.sum("n").alias("support"))
    j = diag.join(predicted, [*by, "class"]).join(true, [*by, "class"])
    p = safe_div(F.col("hit"), F.col("predicted"))
    r = safe_div(F.col("hit"), F.col("support"))
    return j.select(
        *by,
        F.col("class").cast("int").alias("class"),
        p.alias("precision"),
        r.alias("recall"),
        safe_div(F.lit(2.0) * p * r, p + r).alias("f1"),
        F.col("support").cast("double").alias("support"),
    )


def report_averages(report: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """Accuracy, macro average and support-weighted average per group."""
    by = list(by)
    total = F.sum("support")
    acc = F.sum(F.col("recall") * F.col("support")) / total
    g = report.groupBy(*by).agg(
        total.alias("support"),
        acc.alias("accuracy"),
        F.avg("precision").alias("mp"),
        F.avg("recall").alias("mr"),
        F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / total).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / total).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / total).alias("wf"),
    )
    rows = F.array(
        F.struct(F.lit("accuracy").alias("row"), F.col("accuracy").alias("precision"), F.col("accuracy").alias("recall"), F.col("accuracy").alias("f1")),
        F.struct(F.lit("macro avg").alias("row"), F.col("mp").alias("precision"), F.col("mr").alias("recall"), F.col("mf").alias("f1")),
        F.struct(F.lit("weighted avg").alias("row"), F.col("wp").alias("precision"), F.col("wr").alias("recall"), F.col("wf").alias("f1")),
    )
    out = g.select(*by, "support", F.inline(rows))
    return out.select(*by, "row", "precision", "recall", "f1", F.col("support").cast("double").alias("support"))


def full_report(cm: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """Class rows ('0', '1', ...) followed by the three average rows, per group."""
    rep = classification_report(cm, by)
    classes = rep.select(*by, F.col("class").cast("string").alias("row"), "precision", "recall", "f1", "support")
    return classes.unionByName(report_averages(rep, by))


def pick_best(metrics: DataFrame, order_col: str = "model_order") -> DataFrame:
    """Mark is_best on the highest f1_score, the lower order on ties (exactly one row)."""
    w = Window.orderBy(F.desc_nulls_last("f1_score"), order_col)
    return metrics.withColumn("is_best", F.row_number().over(w) == 1)


def threshold_table(scored: DataFrame, by: Sequence[str] = ("model",), digits: int = 9) -> DataFrame:
    """What every possible threshold on ``p1`` catches, highest threshold first, per group.

    Rows at or above the threshold are predicted 1. Scores are rounded to ``digits`` decimals and counted
    first, so the running counts go over distinct scores. ``auc`` is the share of pairs of a positive and
    a negative row in which the positive scores higher, ties counting half; null without both classes.
    """
    by = list(by)
    counts = scored.groupBy(*by, F.round("p1", digits).alias("threshold")).agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") != 1).alias("neg")
    )
    # 4,096 equal ranges of the score, the highest first
    part = F.floor((F.lit(1.0) - F.col("threshold")) * 4096)
    sums = {"tp": F.col("pos"), "fp": F.col("neg"), "position": F.lit(1)}
    running = running_totals(counts, by, part, [F.desc("threshold")], sums)
    # a negative row loses to the positives above it and ties with those beside it
    lost = F.col("neg") * (F.lit(2) * F.col("tp") - F.col("pos"))
    whole = running.groupBy(*by).agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"), F.sum(lost.cast("decimal(38,0)")).alias("halves")
    )
    auc = F.try_divide(F.col("halves").cast("double"), F.lit(2.0) * F.col("n_pos") * F.col("n_neg"))
    return running.join(whole.withColumn("auc", auc), by).select(
        *by,
        F.col("position").cast("int").alias("position"),
        "threshold",
        "tp",
        "fp",
        safe_div(F.col("tp"), F.col("n_pos")).alias("recall"),
        safe_div(F.col("fp"), F.col("n_neg")).alias("false_positive_rate"),
        safe_div(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        "auc",
    )
