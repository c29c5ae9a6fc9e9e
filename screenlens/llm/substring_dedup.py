"""Cut every byte that lies in a 100-byte string which already began earlier in the corpus.

Earlier means in a document with a smaller doc_id, or before it in the same document. Strings never
cross documents and are judged on the input, not on what is left of it.

1. Every 100-byte window picks the 32-byte string in it that hashes least, its anchor. Neighbouring
   windows mostly share one; together they are a passage. Equal windows have equal anchors at equal
   places, so repeats only occur between passages of one anchor, and those meet in a shuffle. A row
   is a few numbers, about one for 35 bytes of text.
2. Passages equal as a whole are one entry; all but the first copy are repeats.
3. Different passages with the same anchor, as at the edges of a copied part, are fetched as text.
   Two-stage suffix sorting orders their windows, and common prefixes of neighbours show the repeats.
4. Each document gets its repeated windows and drops the bytes they cover.

Copies inside a batch are found before the shuffle, so a text that a third of all documents hold
sends one row per batch.

Defined cases: a null text counts as empty; texts under 100 bytes lose nothing; doc_id names a
document, so rows that repeat one are each cut where any of them is; rows without a doc_id come back
whole; what is left is binary, since a cut may fall inside a character; other columns aren't read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenlens.llm.folders import PACKED, new_folder, pack_texts
from screenlens.llm.hashing import mix, powers, prefix_sums, substring_hashes, text_bytes, text_groups
from screenlens.llm.suffix_sort import repeated_windows

SIZE, ANCHOR = 100, 32
REACH = SIZE - ANCHOR + 1  # anchors that a window can pick from
PIECE = 1 << 22
_PLACE = np.uint64((1 << 23) - 1)
RANGE = "doc_id long, start long, n long"


def _least_of_next(values: np.ndarray, n: int) -> np.ndarray:
    """The least of each value and the n - 1 after it."""
    width = 1
    while 2 * width <= n:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - (n - width)], values[n - width :]) if n > width else values


def passages(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """First window, number of windows, anchor hash and text hash of all passages.

    ``ends`` are where the documents in ``data`` end; no window crosses them.
    """
    if len(data) < SIZE:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    sums = prefix_sums(data)
    grams = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * powers(len(sums))[1][: len(sums) - ANCHOR])
    place = np.arange(len(grams), dtype=np.uint64)
    # equal hashes at several places of a window: the leftmost counts
    anchor = (_least_of_next(grams & ~_PLACE | place, REACH) & _PLACE).astype(np.int64)
    fits = np.ones(len(anchor) + SIZE, bool)
    for k in range(1, SIZE):
        fits[np.maximum(ends - k, 0)] = False
    fits = fits[: len(anchor)]
    new = np.ones(len(anchor), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (fits[1:] != fits[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(anchor)))
    first, count = first[fits[first]], count[fits[first]]
    anchor = anchor[first]
    whole = substring_hashes(sums, first, first + count - 1 + SIZE)
    return first, count, grams[anchor], mix(whole + (anchor - first).astype(np.uint64))


def _runs(doc: np.ndarray, start: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of windows in order, with those that touch made one."""
    if not len(doc):
        return doc, start, n
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + n[:-1])
    at = np.flatnonzero(new)
    return doc[at], start[at], np.add.reduceat(n, at)


def _find_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high in text_groups(batch.column("text"), PIECE):
            ids = batch.column("doc_id")[low:high].to_numpy()
            data, offsets = text_bytes(batch.column("text")[low:high])
            for at in range(0, max(1, len(data) - SIZE + 1), PIECE):  # a long text in overlapping pieces
                part = data[at : at + PIECE + SIZE - 1]
                ends = offsets[1:] - at
                first, n, key, whole = passages(part, ends[(ends > 0) & (ends <= len(part))])
                first = first + at
                owner = np.searchsorted(offsets, first, "right") - 1
                doc, start = ids[owner], first - offsets[owner]
                order = np.lexsort((start, doc, whole))
                again = np.zeros(len(order), bool)
                again[order[1:]] = (whole[order[1:]] == whole[order[:-1]]) & (key[order[1:]] == key[order[:-1]])
                d, s, c = _runs(doc[again], start[again], n[again])
                own = mix(d.astype(np.uint64) * np.uint64(31) + s.astype(np.uint64))  # spreads them over all tasks
                new = ~again
                yield pa.RecordBatch.from_arrays(
                    [
                        np.concatenate((key[new], own)).view(np.int64),
                        np.concatenate((whole[new], own)).view(np.int64),
                        np.concatenate((doc[new], d)),
                        np.concatenate((start[new], s)),
                        np.concatenate((n[new], c)),
                        pa.array(np.arange(new.sum() + len(d)) >= new.sum()),
                    ],
                    ["key", "whole", "doc_id", "start", "n", "again"],
                )


def _fetch_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpacker = zstandard.ZstdDecompressor()
    for batch in batches:
        for row in batch.to_pylist():
            text = unpacker.decompress(row["packed"])
            rows = [(p["key"], row["doc_id"], p["start"], p["n"]) for p in row["places"]]
            texts = [text[start : start + n - 1 + SIZE] for _, _, start, n in rows]
            columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.binary())], ["key", "doc_id", "start", "n", "text"])


def _sort_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows among passages that arrive by key and place.

    Passages are sorted in blocks of whole keys. A key with more text than a block is sorted in several;
    windows of its earlier blocks are remembered by their hashes.
    """
    held: list[tuple[int, int, int, int, bytes]] = []
    size, carried_key, carried = 0, None, np.empty(0, np.uint64)

    def judged(rows: list, goes_on: bool) -> pa.RecordBatch:
        nonlocal carried_key, carried
        text = np.frombuffer(b"".join(r[4] for r in rows), np.uint8)
        keys, docs, starts, counts = (np.array([r[k] for r in rows], np.int64) for k in range(4))
        offsets = np.concatenate(([0], np.cumsum(counts - 1 + SIZE)))
        marks = np.zeros(len(text) + 1, np.int64)
        marks[offsets[:-1]] += 1
        marks[offsets[:-1] + counts] -= 1
        wanted = np.cumsum(marks)[:-1] > 0
        again = repeated_windows(text, wanted, SIZE)
        if goes_on or carried_key == keys[0]:
            at = np.flatnonzero(wanted)
            hashes = substring_hashes(prefix_sums(text), at, at + SIZE)
            if carried_key == keys[0]:
                again = np.union1d(again, at[np.isin(hashes, carried)])
            last = hashes[at >= offsets[np.searchsorted(keys, keys[-1])]]
            carried = np.union1d(carried, last) if carried_key == keys[-1] else np.unique(last)
            carried_key = keys[-1] if goes_on else None
        owner = np.searchsorted(offsets, again, "right") - 1
        columns = _runs(docs[owner], starts[owner] + again - offsets[owner], np.ones(len(again), np.int64))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "start", "n"])

    for batch in batches:
        for row in zip(*(batch.column(k).to_pylist() for k in range(5)), strict=True):
            if held and (size > PIECE // 2 and row[0] != held[-1][0] or size > 2 * PIECE):
                yield judged(held, row[0] == held[-1][0])
                held, size = [], 0
            held.append(row)
            size += len(row[4])
    if held:
        yield judged(held, False)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpacker = zstandard.ZstdDecompressor()
    for batch in batches:
        for low in range(0, batch.num_rows, 500):
            out = []
            for row in batch.slice(low, 500).to_pylist():
                text = unpacker.decompress(row["packed"])
                left, at, removed, spans = [], 0, 0, 0
                for place in sorted(row["places"] or (), key=lambda p: p["start"]):
                    start, end = place["start"], min(len(text), place["start"] + place["n"] - 1 + SIZE)
                    if end <= at:
                        continue
                    if start > at or not spans:
                        left.append(text[at:start])
                        spans += 1
                    removed += end - max(at, start)
                    at = end
                left.append(text[at:])
                out.append((row["doc_id"], len(text), removed, spans, b"".join(left)))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )


def drop_repeated_strings(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes ``kept``."""
    spark = docs.sparkSession
    folder = new_folder(spark, "repeated-strings")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    named = rows.where("doc_id IS NOT NULL")
    found = named.mapInArrow(_find_passages, f"key long, whole long, {RANGE}, again boolean")
    by_key = Window.partitionBy("key")
    copy = F.coalesce(F.lag("whole").over(by_key.orderBy("whole", "doc_id", "start")) == F.col("whole"), F.lit(False))
    judged = found.withColumn("copy", F.col("again") | copy).withColumn(
        "mixed", F.min("whole").over(by_key) != F.max("whole").over(by_key)
    )
    judged.where("copy OR mixed").select("key", "doc_id", "start", "n", "copy").write.parquet(f"{folder}/passages")
    judged = spark.read.parquet(f"{folder}/passages")

    packed = rows.mapInArrow(pack_texts, PACKED)
    open_places = judged.where("NOT copy").groupBy("doc_id").agg(F.collect_list(F.struct("key", "start", "n")).alias("places"))
    texts = packed.join(open_places, "doc_id").mapInArrow(_fetch_texts, f"key long, {RANGE}, text binary")
    sorted_ = texts.repartition("key").sortWithinPartitions("key", "doc_id", "start").mapInArrow(_sort_passages, RANGE)
    repeats = judged.where("copy").select("doc_id", "start", "n").unionAll(sorted_)
    places = repeats.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("places"))
    return packed.join(places, "doc_id", "left").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
