"""What each document filter removes, alone and after others, for every order of the filters.

Every filter has a relation of its own: the ids of the documents that fail it, stored as a table. The
documents left by a set of filters are those of a smaller set without the ids that one more filter fails
(left anti joins); the documents a filter fails at all are found by left semi joins. Which documents are
left depends on the set of filters applied, not on their order, so 2 ** n sets answer all n! orders.

Defined cases: a document with a null part is in the part with the empty name; rows without an id are
left out; an id that repeats counts once, in its first part, and fails what any of its rows fails; an id
without labels is neither good nor toxic. Other columns aren't read. An empty table gives an empty result.
"""

from __future__ import annotations

from itertools import combinations, permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenlens.llm.folders import new_folder
from screenlens.llm.words import words

COUNTED = ("documents", "good", "toxic")


def text_failures(docs: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The documents (``doc_id``, ``part``) and the ids that fail each of five filters on whole texts.

    A: under 100 words. B: under 80 % distinct words. C: over 10 % capitals A to Z. D: a character of
    ``#$%&*|``. E: the text of a smaller doc_id.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "filters")
    text = F.coalesce("text", F.lit(""))
    n_words = F.size("words")
    rules = {
        "A": n_words < 100,
        "B": 100 * F.size(F.array_distinct("words")) < 80 * n_words,
        "C": 100 * F.length(F.regexp_replace("text", "[^A-Z]+", "")) > 10 * F.length("text"),
        "D": F.col("text").rlike(r"[#$%&*|]"),
    }
    rows = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"), text.alias("text")
    )
    failed = F.array_compact(F.array(*[F.when(rule, name) for name, rule in rules.items()]))
    rows.withColumn("words", words(F.col("text"))).select(
        "doc_id", "part", failed.alias("failed"), F.sha2("text", 256).alias("digest")
    ).write.parquet(f"{folder}/judged")
    judged = spark.read.parquet(f"{folder}/judged")

    first_of_text = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    copies = judged.join(first_of_text, "doc_id", "left_anti").select("doc_id", F.lit("E").alias("filter"))
    single = judged.select("doc_id", F.explode("failed").alias("filter"))
    single.unionByName(copies).distinct().write.partitionBy("filter").parquet(f"{folder}/failing")
    failing = spark.read.schema("doc_id long, filter string").parquet(f"{folder}/failing")
    return judged.select("doc_id", "part"), {
        name: failing.where(F.col("filter") == name).select("doc_id") for name in [*rules, "E"]
    }


def _counts(docs: DataFrame, applied: str) -> DataFrame:
    sums = [F.count("*").alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")]
    return docs.groupBy("part").agg(*sums).select("part", F.lit(applied).alias("applied"), *COUNTED)


def _union(frames: list[DataFrame]) -> DataFrame:
    whole = frames[0]
    for frame in frames[1:]:
        whole = whole.unionByName(frame)
    return whole


def audit(docs: DataFrame, failing: dict[str, DataFrame], labels: DataFrame) -> DataFrame:
    """Per ``part``, ``filter_order`` and ``step``: what the step's filter removes after those before it.

    ``docs`` has ``doc_id`` and ``part``; ``failing`` names each filter by one letter and gives the table of
    ids that fail it; ``labels`` has ``doc_id``, ``quality`` and ``toxic``. Returns ``kept``, ``removed``,
    ``redundant`` (failing, but removed earlier), ``unique_fails`` (failing no other filter), ``good_lost``,
    ``toxic_lost`` and ``shapley``, the filter's removals summed over all orders.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "filter-audit")
    marks = labels.groupBy("doc_id").agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    one = docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("part").alias("part"))
    one.join(marks, "doc_id", "left").write.parquet(f"{folder}/documents")
    marked = spark.read.parquet(f"{folder}/documents")

    names = sorted(failing)
    left = {"": marked}
    for size in range(1, len(names) + 1):
        for chosen in combinations(names, size):
            left["".join(chosen)] = left["".join(chosen[:-1])].join(failing[chosen[-1]], "doc_id", "left_anti")
    _union([_counts(rows, applied) for applied, rows in left.items()]).write.parquet(f"{folder}/left")
    _union([_counts(marked.join(failing[x], "doc_id", "left_semi"), x) for x in names]).write.parquet(f"{folder}/failed")
    return _by_order(spark.read.parquet(f"{folder}/left"), spark.read.parquet(f"{folder}/failed"), names)


def _by_order(left: DataFrame, failed: DataFrame, names: list[str]) -> DataFrame:
    """All orders and steps from the documents left by each set of filters and those each filter fails."""
    spark = left.sparkSession
    every = "".join(names)
    steps = [
        ("".join(order), k + 1, order[k], "".join(sorted(order[:k])), "".join(sorted(order[: k + 1])))
        for order in permutations(names)
        for k in range(len(names))
    ]
    # a filter comes after a given set of k others in k! (n - k - 1)! orders
    cases = [
        F.struct(
            *[F.lit(x).alias(c) for x, c in zip(case, ("filter", "before", "after"), strict=True)],
            F.lit(factorial(len(case[1])) * factorial(len(names) - len(case[1]) - 1)).cast("long").alias("orders"),
        )
        for case in sorted({s[2:] for s in steps})
    ]
    steps = spark.createDataFrame(steps, "filter_order string, step int, filter string, before string, after string")

    def counts(table: DataFrame, applied: str, prefix: str) -> DataFrame:
        return table.select("part", F.col("applied").alias(applied), *[F.coalesce(c, F.lit(0)).alias(f"{prefix}_{c}") for c in COUNTED])

    parts = left.where("applied = ''").select("part", F.inline(F.array(*cases)))
    zero = {c: 0 for c in (*[f"{p}_{c}" for p in ("before", "after") for c in COUNTED], "failed_documents")}
    known = (
        parts.join(counts(left, "before", "before"), ["part", "before"], "left")
        .join(counts(left, "after", "after"), ["part", "after"], "left")
        .join(counts(failed, "filter", "failed"), ["part", "filter"], "left")
        .fillna(zero)
    )

    def lost(count: str) -> Column:
        return F.col(f"before_{count}") - F.col(f"after_{count}")

    measured = known.select(
        "part", "filter", "before", "after", "orders",
        F.col("after_documents").alias("kept"),
        lost("documents").alias("removed"),
        (F.col("failed_documents") - lost("documents")).alias("redundant"),
        lost("good").alias("good_lost"),
        lost("toxic").alias("toxic_lost"),
    )
    alone = measured.groupBy("part", "filter").agg(
        F.max(F.when(F.col("after") == every, F.col("removed"))).alias("unique_fails"),
        F.sum(F.col("removed") * F.col("orders")).alias("shapley"),
    )
    return (
        measured.drop("orders")
        .join(alone, ["part", "filter"])
        .join(F.broadcast(steps), ["filter", "before", "after"])
        .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    )
