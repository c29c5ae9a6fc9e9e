"""Near-duplicate documents by min-max hashing.

A document is the set of its distinct five-word shingles. Each of ``HASHES`` permutations gives two
sketch values, the least and the greatest hash of the set, so a sketch of 128 values takes 64 hash
evaluations per shingle. Two sets agree on a value with the probability of their similarity.

1. Documents with equal sets form a class; only its smallest document goes on.
2. Bands of four sketch values put similar classes into common buckets. 32 bands miss a pair of
   similarity 0.75 with a probability under 1 in 100,000.
3. Each document is paired with one other: of the smallest documents of its buckets, the one it meets
   in most buckets. Pairs are confirmed on their full shingle sets and form components. This joins
   most of a large family at the price of one pair a member.
4. Members of buckets that still hold several components are searched exactly. Each set is ordered
   from rare to common shingles. Two similar sets have their first common shingle near the start of
   both, so only sets that share such a shingle are paired, and every such pair of two components is
   confirmed.

Defined cases: null, empty and blank texts have an empty set and are linked with nothing; texts with
fewer than five words have one shingle, their whole sequence; rows without a doc_id are left out,
as nothing could refer to them; other columns aren't read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlens.llm.components import connected_components
from screenlens.llm.folders import PACKED, new_folder, pack_texts, small_batches
from screenlens.llm.hashing import mix, shingle_hashes, text_groups, word_hashes

HASHES, ROWS = 64, 4
BANDS = 2 * HASHES // ROWS
BINS = 22  #: bits of a shingle that choose its counter
_SIZES = np.unique((1.1 ** np.arange(300)).astype(np.int64))  # where classes of set sizes begin
_FACTORS = np.random.default_rng(5).integers(1, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of every text, ascending, and where each text's set begins."""
    hashes, first = shingle_hashes(*word_hashes(texts))
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def _sketch(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sketch values of every non-empty set: a row per set, least and greatest value by turns."""
    starts = first[:-1][np.diff(first) > 0]
    out = np.empty((len(starts), 2 * HASHES), np.uint64)
    for k, factor in enumerate(_FACTORS if len(starts) else ()):
        permuted = hashes * factor
        out[:, 2 * k] = np.minimum.reduceat(permuted, starts)
        out[:, 2 * k + 1] = np.maximum.reduceat(permuted, starts)
    return out


def sketches(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, the set's digest ``d1``, ``d2`` and its ``bands``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in text_groups(batch.column("text")):
                rows = batch.slice(start, end - start)
                hashes, first = _sets(rows.column("text"))
                values = _sketch(hashes, first)
                keys = np.zeros((len(values), BANDS), np.uint64)
                for k in range(ROWS):
                    keys = mix(keys + values[:, k::ROWS] + np.uint64(k + 1))
                keys = mix(keys + np.arange(BANDS, dtype=np.uint64))
                counts = np.diff(first)
                full = counts > 0
                digests = np.zeros((2, rows.num_rows), np.int64)
                for k in range(2):
                    if full.any():
                        sums = np.add.reduceat(mix(hashes + np.uint64(k)), first[:-1][full])
                        digests[k][full] = sums.view(np.int64)
                offsets = np.concatenate(([0], np.cumsum(full * BANDS))).astype(np.int32)
                bands = pa.ListArray.from_arrays(offsets, keys.view(np.int64).ravel())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), counts, digests[0], digests[1], bands],
                    ["doc_id", "n_shingles", "d1", "d2", "bands"],
                )

    return (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .where("doc_id IS NOT NULL")
        .mapInArrow(sketch, "doc_id long, n_shingles long, d1 long, d2 long, bands array<long>")
    )


def _shingle_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The shingle sets (``id``, ``shingles``) of the documents in ``ids``; texts are shuffled compressed."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                rows = batch.slice(low, 500)
                hashes, first = _sets(pa.array([unpacker.decompress(t.as_py()).decode() for t in rows.column("packed")]))
                whole = [hashes[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(whole, pa.binary())], ["id", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack_texts, PACKED)
    return texts.join(ids.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").mapInArrow(
        sets, "id long, shingles binary"
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``u``, ``v``) whose full shingle sets are similar enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("a"), batch.column("b"), strict=True):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                common = len(a) + len(b) - len(np.union1d(a, b))
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["u", "v"]).filter(pa.array(keep, pa.bool_()))

    both = pairs.join(sets.select(F.col("id").alias("u"), F.col("shingles").alias("a")), "u").join(
        sets.select(F.col("id").alias("v"), F.col("shingles").alias("b")), "v"
    )
    return both.select("u", "v", "a", "b").mapInArrow(confirm, "u long, v long")


def _placed(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """The members of all buckets (``key``, ``id``) with their component ``comp``."""
    return buckets.join(components.withColumnRenamed("u", "id"), "id", "left").select(
        "key", "id", F.coalesce("v", "id").alias("comp")
    )


def _paired_with_heads(buckets: DataFrame) -> DataFrame:
    """One pair (``u``, ``v``) per document: the head of a bucket, its smallest document, that it meets most often."""
    heads = buckets.groupBy("key").agg(F.min("id").alias("head"))
    met = buckets.join(heads, "key").where("id <> head").groupBy("id", "head").agg(F.count("*").alias("n"))
    return met.groupBy(F.col("id").alias("v")).agg(F.max_by("head", F.struct("n", -F.col("head"))).alias("u")).select("u", "v")


def _shingle_counts(sets: DataFrame) -> np.ndarray:
    """How many sets have a shingle, by its upper bits; shingles with equal upper bits are counted together."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = np.frombuffer(b"".join(batch.column("shingles").to_pylist()), np.uint64)
            bins, n = np.unique(hashes >> np.uint64(64 - BINS), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(bins.astype(np.int64)), pa.array(n)], ["bin", "n"])

    several = sets.mapInArrow(count, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).where("n > 1").toArrow()
    counts = np.ones(1 << BINS, np.int32)
    counts[several["bin"].to_numpy()] = np.minimum(several["n"].to_numpy(), (1 << 31) - 1)
    return counts


def _rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The shingles by which a set (``id``, ``comp``, ``shingles``) can meet a similar one.

    ``rest`` counts the set's shingles from this one on, in the order from rare to common. Two sets
    whose first common shingle this is have at most ``rest`` shingles in common. A set is listed once
    as the ``shorter`` of a pair, under the class of its own size, and as the longer one under the
    classes of all sizes that are still similar enough.
    """
    shared = sets.sparkSession.sparkContext.broadcast(_shingle_counts(sets))

    def listed(hashes: np.ndarray) -> tuple[np.ndarray, ...]:
        counts = shared.value[hashes >> np.uint64(64 - BINS)]
        order = np.lexsort((hashes, counts))
        n = len(hashes)
        rest = n - np.arange(n)
        longest = np.minimum(n, rest * (100 + percent) // percent - n)  # the largest shorter partner
        least = -(-percent * n // 100)
        at = np.flatnonzero((longest >= least) & (counts[order] > 1))
        low = np.searchsorted(_SIZES, least, "right")
        classes = np.searchsorted(_SIZES, longest[at], "right") - low + 1
        size = np.arange(classes.sum()) - np.repeat(np.cumsum(classes) - classes, classes) + low
        own = at[longest[at] == n]
        at = np.concatenate((own, np.repeat(at, classes)))
        size = np.concatenate((np.full(len(own), np.searchsorted(_SIZES, n, "right")), size))
        return hashes[order[at]].view(np.int64), size, rest[at], np.arange(len(at)) < len(own)

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                rows = batch.slice(low, 500)
                sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows.column("shingles")]
                parts = [listed(x) for x in sets]
                each = np.repeat(np.arange(len(parts)), [len(x[0]) for x in parts])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x)) for x in zip(*parts, strict=True)]
                    + [pa.array(np.array([len(x) for x in sets])[each]), *(rows.column(c).take(pa.array(each)) for c in ("id", "comp"))],
                    ["shingle", "size", "rest", "shorter", "n", "id", "comp"],
                )

    return sets.mapInArrow(rare, "shingle long, size long, rest long, shorter boolean, n long, id long, comp long")


def _remaining_pairs(rare: DataFrame, percent: int, share: int = 1000) -> DataFrame:
    """All pairs (``u``, ``v``) of different components that can be similar enough.

    Most members of a large group are in one component by now. They are paired with the group's other
    members, not with each other, and dealt out in shares.
    """
    groups = (
        rare.groupBy("shingle", "size", "comp")
        .agg(F.count("*").alias("n"))
        .groupBy("shingle", "size")
        .agg(F.max_by("comp", "n").alias("main"), F.count("*").alias("comps"), F.sum("n").alias("members"))
        .where("comps > 1")
        .select("shingle", "size", "main", F.floor(F.col("members") / share).alias("last"))
    )
    rows = rare.join(groups, ["shingle", "size"]).withColumn("is_main", F.col("comp") == F.col("main"))
    one, every = F.array(F.pmod(F.xxhash64("id"), F.col("last") + 1)), F.sequence(F.lit(0).cast("long"), "last")
    key = ["shingle", "size", "with_main", "part"]
    shorter = (
        rows.where("shorter")
        .withColumnRenamed("is_main", "with_main")
        .select(*key[:3], F.explode(F.when(F.col("with_main"), one).otherwise(every)).alias("part"), F.struct("id", "comp", "n", "rest").alias("a"))
    )
    longer = (
        rows.where("NOT shorter")
        .withColumn("with_main", F.explode(F.when(F.col("is_main"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))))
        .select(*key[:3], F.explode(F.when(F.col("with_main"), every).otherwise(one)).alias("part"), F.struct("id", "comp", "n", "rest").alias("b"))
    )
    enough = F.least("a.rest", "b.rest") * (100 + percent) >= percent * (F.col("a.n") + F.col("b.n"))
    alike = [F.col(f"s.{c}") == F.col(f"l.{c}") for c in key]
    met = shorter.alias("s").join(longer.alias("l"), [*alike, F.col("a.comp") != F.col("b.comp"), F.col("a.n") <= F.col("b.n"), enough])
    return met.select(F.least("a.id", "b.id").alias("u"), F.greatest("a.id", "b.id").alias("v")).distinct()


def _linked(buckets: DataFrame, sets: DataFrame, folder: str, percent: int) -> DataFrame:
    """The components (``u``, and its smallest member ``v``) of all bucket members that are similar enough."""
    spark = buckets.sparkSession

    def confirmed(name: str, pairs: DataFrame) -> DataFrame:
        pairs.write.parquet(f"{folder}/{name}-pairs")
        _confirmed(spark.read.parquet(f"{folder}/{name}-pairs"), sets, percent).write.parquet(f"{folder}/{name}-links")
        return spark.read.parquet(f"{folder}/{name}-links")

    links = confirmed("head", _paired_with_heads(buckets))
    components = connected_components(links)
    members = _placed(buckets, components)
    mixed = members.groupBy("key").agg(F.min("comp").alias("c1"), F.max("comp").alias("c2")).where("c1 <> c2")
    left = members.join(mixed, "key", "left_semi").select("id", "comp").distinct()
    sets.join(left, "id").write.parquet(f"{folder}/left")
    _rare_shingles(spark.read.parquet(f"{folder}/left"), percent).write.parquet(f"{folder}/rare")
    more = confirmed("left", _remaining_pairs(spark.read.parquet(f"{folder}/rare"), percent))
    return components if more.isEmpty() else connected_components(links.unionAll(more))


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` (the component's first)."""
    spark = docs.sparkSession
    folder = new_folder(spark, "near-duplicates")
    sketches(docs).write.parquet(f"{folder}/sketches")
    known = spark.read.parquet(f"{folder}/sketches")
    full = known.where("n_shingles > 0")
    classes = full.groupBy("d1", "d2").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("n"))
    heads = full.join(classes, (full.doc_id == classes.class_id), "left_semi")
    keys = heads.select(F.col("doc_id").alias("id"), F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    keys.join(shared, "key", "left_semi").write.parquet(f"{folder}/buckets")
    buckets = spark.read.parquet(f"{folder}/buckets")
    with small_batches(spark):
        _shingle_sets(docs, buckets.select("id").distinct()).write.parquet(f"{folder}/sets")
        components = _linked(buckets, spark.read.parquet(f"{folder}/sets"), folder, percent)

    by_class = classes.select("d1", "d2", "class_id").join(
        components.withColumnRenamed("u", "class_id"), "class_id", "left"
    )
    placed = known.select("doc_id", "n_shingles", "d1", "d2").join(by_class, ["d1", "d2"], "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("v", "class_id")).otherwise(F.col("doc_id"))
    return placed.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id")
    )


def keep_first_of_group(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The documents without near copies of an earlier one, in the columns they came with.

    Rows without a doc_id stay.
    """
    copies = near_duplicates(docs, percent).where("NOT kept").select(F.col("doc_id").alias("copy_id"))
    rows = docs.select(F.struct("*").alias("doc"))
    kept = rows.join(copies, F.col("doc.doc_id").cast("long") == F.col("copy_id"), "left_anti")
    return kept.select(*[F.col(f"doc.`{c}`").alias(c) for c in docs.columns])
