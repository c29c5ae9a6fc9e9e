"""Find benchmark items inside documents by SimHash over item-sized windows.

A window is as many words as an item has, or the whole document if that is shorter. Its fingerprint is 64 bits: per bit, the sum over its words
of plus or minus one. Fingerprints lie in eight byte-wide tables that also hold every value one bit
away. Two fingerprints within ``RADIUS`` = 15 bits differ by at most one bit in some byte, so the
tables miss none of them. Candidates are confirmed by the weighted similarity of their five-word
shingles, where a shingle that several items share weighs less. Sharing is counted over the different
texts of all items, so neither a repeated item nor the split into blocks changes a verdict.

A window without any shingle of an item has similarity 0, so only windows around shared shingles get
a fingerprint.

Items are a stated query set. They go to the tasks in blocks of ``block_items``, one pass over the
documents per block, so no broadcast grows with their number. Documents are neither shuffled nor
compared with each other.

Defined cases: null or blank items match nothing; items of fewer than five words have one shingle,
their whole sequence; null and empty documents match nothing; repeated items are each found;
documents of any length are searched whole; other columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlens.llm.folders import new_folder
from screenlens.llm.hashing import mix, shingle_hashes, text_groups, word_hashes

SIZE = 5
RADIUS = 15
_BYTES = np.arange(256, dtype=np.uint8)
_NEAR = np.concatenate([_BYTES[:, None], _BYTES[:, None] ^ (1 << np.arange(8)).astype(np.uint8)], axis=1)


def _signs(words: np.ndarray) -> np.ndarray:
    """A row of 64 values, plus or minus one, for every word."""
    bits = np.unpackbits(mix(words).view(np.uint8).reshape(-1, 8), axis=1)
    return bits.astype(np.int32) * 2 - 1


def fingerprints(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """The fingerprints, eight bytes each, of the windows of one length that begin at ``starts``."""
    sums = np.zeros((len(words) + 1, 64), np.int32)
    np.cumsum(_signs(words), axis=0, out=sums[1:])
    return np.packbits(sums[starts + length] - sums[starts] > 0, axis=1)


class ItemIndex:
    """The items of one block: shingles with weights, and fingerprints in byte tables by window length."""

    def __init__(self, item_ids: list[int], texts: list[str | None], shared: np.ndarray, owners: np.ndarray):
        """``shared`` has the shingles that several items own, and ``owners`` how many do."""
        words, first = word_hashes(pa.array(texts, pa.string()))
        shingles, begins = shingle_hashes(words, first, SIZE)
        self.item_ids = item_ids
        self.sets = [np.unique(shingles[a:b]) for a, b in zip(begins[:-1], begins[1:], strict=True)]
        self.shingles = np.unique(np.concatenate([*self.sets, np.empty(0, np.uint64)]))
        self.weights = np.ones(len(self.shingles))
        self.weights[np.searchsorted(self.shingles, shared)] = 1 / owners
        self.marks = np.zeros(1 << 20, bool)  # by the shingles' upper 20 bits, to pass over most others
        self.marks[self.shingles >> np.uint64(44)] = True
        self.by_length: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        n = np.diff(first)
        for length in np.unique(n[n > 0]).tolist():
            own = np.flatnonzero(n == length)
            prints = np.concatenate([fingerprints(words[first[i] : first[i + 1]], np.array([0]), length) for i in own])
            table = np.zeros((8, 256, len(own)), bool)
            for byte in range(8):
                for k in range(len(own)):
                    table[byte, _NEAR[prints[k, byte]], k] = True
            self.by_length[length] = own, prints, table

    def shared(self, shingles: np.ndarray) -> np.ndarray:
        """Positions of the shingles that an item has."""
        at = np.flatnonzero(self.marks[shingles >> np.uint64(44)])
        return at[np.isin(shingles[at], self.shingles)]

    def weigh(self, shingles: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)
        return np.where(self.shingles[at] == shingles, self.weights[at], 1.0)

    def similarity(self, item: int, window: np.ndarray) -> float:
        own = self.sets[item]
        common = self.weigh(np.intersect1d(own, window)).sum()
        return common / self.weigh(np.union1d(own, window)).sum()

    def find(self, words: np.ndarray, least: float) -> dict[int, float]:
        """Items in a document, each with its greatest similarity to a window."""
        found: dict[int, float] = {}
        by_size: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for length, (own, prints, table) in self.by_length.items():
            span = min(length, len(words))
            size = min(SIZE, length)
            if size not in by_size:
                shingles, _ = shingle_hashes(words, np.array([0, len(words)]), size)
                by_size[size] = shingles, self.shared(shingles)
            shingles, shared = by_size[size]
            if not len(shared):
                continue
            near = np.zeros(len(words) - span + 2, np.int64)
            np.add.at(near, np.maximum(0, shared - span + size), 1)
            np.add.at(near, np.minimum(shared, len(words) - span) + 1, -1)
            starts = np.flatnonzero(np.cumsum(near)[:-1])
            if not len(starts):
                continue
            low = int(starts[0])
            seen = fingerprints(words[low : starts[-1] + span], starts - low, span)
            hit = np.zeros((len(starts), len(own)), bool)
            for byte in range(8):
                hit |= table[byte, seen[:, byte]]
            w, k = np.nonzero(hit)
            near = np.bitwise_count(seen[w] ^ prints[k]).sum(axis=1) <= RADIUS
            for start, item in zip(starts[w[near]].tolist(), own[k[near]].tolist(), strict=True):
                score = self.similarity(item, np.unique(shingles[start : start + span - size + 1]))
                if score >= least:
                    item_id = self.item_ids[item]
                    found[item_id] = max(score, found.get(item_id, 0.0))
        return found


def _shared_shingles(items: DataFrame) -> DataFrame:
    """Per ``block``, its shingles that items of several different texts own, in any block, and the number of these texts."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in text_groups(batch.column("text")):
                part = batch.slice(start, end - start)
                words, first = word_hashes(part.column("text"))
                shingles, begins = shingle_hashes(words, first, SIZE)
                # equal words in equal order make equal texts, whatever their case and spacing
                texts = [mix(words[a:b] + np.arange(b - a, dtype=np.uint64)).sum(dtype=np.uint64) for a, b in zip(first[:-1], first[1:], strict=True)]
                each = np.repeat(np.arange(part.num_rows), np.diff(begins))
                yield pa.RecordBatch.from_arrays(
                    [part.column("block").take(pa.array(each)), pa.array(np.array(texts, np.uint64)[each].view(np.int64)), pa.array(shingles.view(np.int64))],
                    ["block", "words", "shingle"],
                )

    owned = items.select("block", "text").mapInArrow(split, "block long, words long, shingle long").distinct()
    owners = owned.groupBy("shingle").agg(F.countDistinct("words").alias("owners")).where("owners > 1")
    return owned.select("block", "shingle").distinct().join(owners, "shingle")


def benchmark_matches(
    docs: DataFrame, items: DataFrame, least: float = 0.75, block_items: int = 10_000
) -> DataFrame:
    """One row per document and item found in it: ``doc_id``, ``item_id``, ``similarity``."""
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    blocks = max(1, -(-items.count() // block_items))
    numbered = items.select(F.col("item_id").cast("long").alias("item_id"), "text").withColumn(
        "block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    )
    folder = new_folder(spark, "benchmark")
    _shared_shingles(numbered).write.parquet(folder)
    common = spark.read.parquet(folder)
    found = None
    for block in range(blocks):
        own = numbered.where(F.col("block") == block).toPandas()
        several = common.where(F.col("block") == block).toPandas()
        shared = spark.sparkContext.broadcast(
            (own["item_id"].tolist(), own["text"].tolist(), several["shingle"].to_numpy(np.int64).view(np.uint64), several["owners"].to_numpy(np.int64))
        )

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(*shared.value)
            for batch in batches:
                for start, end in text_groups(batch.column("text")):
                    part = batch.slice(start, end - start)
                    words, first = word_hashes(part.column("text"))
                    shingles, begins = shingle_hashes(words, first, SIZE)
                    owner = np.searchsorted(begins, index.shared(shingles), "right") - 1
                    short = np.flatnonzero(np.diff(first) > 0) if min(index.by_length, default=SIZE) < SIZE else owner
                    out = [
                        (part.column("doc_id")[i].as_py(), item, score)
                        for i in np.union1d(owner, short).tolist()
                        for item, score in index.find(words[first[i] : first[i + 1]], least).items()
                    ]
                    if out:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(x, t) for x, t in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), pa.float64()), strict=True)],
                            ["doc_id", "item_id", "similarity"],
                        )

        matches = rows.mapInArrow(search, "doc_id long, item_id long, similarity double")
        found = matches if found is None else found.unionAll(matches)
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame, least: float = 0.75) -> DataFrame:
    """The documents in which no item is found, in the columns they came with; rows without a doc_id stay."""
    leaks = benchmark_matches(docs, items, least).select(F.col("doc_id").alias("leak_id")).distinct()
    rows = docs.select(F.struct("*").alias("doc"))
    kept = rows.join(leaks, F.col("doc.doc_id").cast("long") == F.col("leak_id"), "left_anti")
    return kept.select(*[F.col(f"doc.`{c}`").alias(c) for c in docs.columns])
