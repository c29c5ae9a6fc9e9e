"""Collocations: phrases whose words stand together more often than by chance, per language.

Frequent phrases are mined by a sample and a border:

1. A sample of the documents proposes phrases, at a lowered threshold.
2. A pass over all documents counts them exactly, together with their negative border: phrases that
   weren't proposed though the shorter phrases in them were, which includes every single word.
3. A border phrase that turns out frequent makes longer phrases possible that weren't counted yet.
   Further passes count just those, until no such phrase is left. So the sample changes the time that
   mining takes, never its result.

Proposed phrases travel as a bitmap of fixed size. Two phrases may share a bit, which only adds
counted phrases. Every phrase is counted in full within one pass.

A phrase is scored at its weakest cut: with the first k words seen l times and the rest r times, the
score is ``a * a / (l * r)`` for a phrase seen a times.

Defined cases: a null text is empty; a null language is ``und``; a doc_id may be null or repeat, as
rows are only counted; other columns aren't read; an empty table gives an empty result. Texts are
worked off in groups of a few megabytes, so memory grows only with the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenlens.llm.folders import new_folder, small_batches
from screenlens.llm.hashing import BASE, mix, text_bytes, text_groups, word_hashes

BITS = 27  #: the bitmap of proposed phrases has 2 ** BITS bits, 16 MB
_PAGE = 15  #: and is put together in pages of 2 ** _PAGE bits
_KIND = np.zeros(256, np.uint8)  # 0: part of a word, 1: between words, 2: ends a piece
_KIND[[0x20, 0x09]] = 1
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
COUNTS = "lang string, words int, phrase string, n long"


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of all texts in order, and the number of the piece that each stands in."""
    texts = texts.cast(pa.large_string()).fill_null("")
    # a newline ends a piece, so pieces never run on into the next text
    empty, newline = (pa.scalar(x, pa.large_string()) for x in ("", "\n"))
    data, _ = text_bytes(pc.binary_join_element_wise(texts, empty, newline))
    kind = _KIND[data]
    inside = kind == 0
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    chars = _LOWER[data[inside]]
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(chars)])
    return words.dictionary_encode(), np.searchsorted(np.flatnonzero(kind == 2), starts)


def _positions(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BITS)).astype(np.int64)


def _has(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = _positions(hashes)
    return (bitmap[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def _lang_hash(lang: str) -> np.uint64:
    return word_hashes(pa.array([f"lang-{lang}"]))[0][0]


def _longer(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word at their end."""
    return mix(hashes * BASE + words)


def _distinct(ids: list[np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct row of word ids first stands, and how often it occurs."""
    key = ids[0].astype(np.int64)
    for more in ids[1:]:
        if len(key) and int(key.max()) >= (1 << 62) // size:
            key = np.unique(key, return_inverse=True)[1]
        key = key * size + more
    _, first, counts = np.unique(key, return_index=True, return_counts=True)
    return first, counts


def phrase_counts(docs: DataFrame, longest: int, allowed: np.ndarray, counted: np.ndarray | None = None) -> DataFrame:
    """Partial counts (``COUNTS``) of phrases whose shorter phrases are all in the bitmap ``allowed``.

    Phrases for which that held in ``counted`` already are left out. Without ``counted``, single words
    are counted too, and the empty phrase stands for all words. ``docs`` has ``lang`` and ``text``.
    """
    shared = docs.sparkSession.sparkContext.broadcast((allowed, counted))

    def count(lang: str, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        allowed, counted = shared.value
        encoded, piece = _words(texts)
        ids, vocabulary = encoded.indices.to_numpy(zero_copy_only=False), encoded.dictionary
        if not len(ids):
            return

        def rows(size: int, phrases: pa.Array, n: np.ndarray) -> pa.RecordBatch:
            columns = [pa.array([lang] * len(n), pa.string()), pa.array(np.full(len(n), size, np.int32)), phrases.cast(pa.string())]
            return pa.RecordBatch.from_arrays([*columns, pa.array(n.astype(np.int64))], ["lang", "words", "phrase", "n"])

        if counted is None:
            yield rows(0, pa.array([""]), np.array([len(ids)]))
            yield rows(1, vocabulary, np.bincount(ids, minlength=len(vocabulary)))
        words = (word_hashes(vocabulary)[0] ^ _lang_hash(lang))[ids]
        hashes, at = words, np.arange(len(ids))
        for size in range(2, longest + 1):
            # hashes[i] is the phrase of size - 1 words that begins at word at[i]
            begins = np.flatnonzero((at[1:] == at[:-1] + 1) & (piece[at[:-1]] == piece[np.minimum(at[:-1] + size - 1, len(ids) - 1)]))
            old = hashes
            within = _has(allowed, old)
            new = within[begins] & within[begins + 1]
            if counted is not None:
                before = _has(counted, old)
                new &= ~(before[begins] & before[begins + 1])
            chosen = at[begins[new]]
            first, n = _distinct([ids[chosen + k] for k in range(size)], len(vocabulary))
            parts = [vocabulary.take(pa.array(ids[chosen[first] + k])) for k in range(size)]
            yield rows(size, pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())), n)
            at = at[begins]
            hashes = _longer(old[begins], words[at + size - 1])

    def count_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                texts = batch.column("text").filter(pc.equal(langs.indices, code))
                for start, end in text_groups(texts):
                    for counted in count(lang, texts.slice(start, end - start)):
                        # small batches, as the other side holds whole ones
                        for at in range(0, counted.num_rows, 1 << 16):
                            yield counted.slice(at, 1 << 16)

    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(count_all, COUNTS)


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """The bitmap of all phrases in a table with ``lang``, ``words`` and ``phrase``."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = batch.column("lang").dictionary_encode()
            seed = np.array([_lang_hash(x) for x in seeds.dictionary.to_pylist()], np.uint64)[seeds.indices.to_numpy()]
            words, first = word_hashes(batch.column("phrase"))
            sizes = np.diff(first)
            words ^= np.repeat(seed, sizes)
            hashes = words[first[:-1]]
            for k in range(1, sizes.max(initial=1)):
                longer = sizes > k
                hashes[longer] = _longer(hashes[longer], words[first[:-1][longer] + k])
            at = _positions(hashes)
            yield pa.RecordBatch.from_arrays([pa.array(at >> _PAGE), pa.array(at & ((1 << _PAGE) - 1))], ["page", "bit"])

    pages = (
        phrases.where("words > 0")
        .select("lang", "phrase")
        .mapInArrow(places, "page long, bit long")
        .groupBy("page")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(1 << (BITS - 3), np.uint8)
    for page, bits in zip(pages["page"].to_pylist(), pages["bits"].to_pylist(), strict=True):
        start = page << (_PAGE - 3)
        bitmap[start : start + len(bits)] = np.frombuffer(bits, np.uint8)
    return bitmap


def frequent_phrases(docs: DataFrame, longest: int = 3, least: int = 10, one_in: int = 20) -> DataFrame:
    """Exact counts (``COUNTS``) of all phrases up to ``longest`` words that occur at least ``least`` times.

    The phrase without words counts all words of its language. One document in ``one_in`` is in the sample.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "phrases")

    def counted(name: str, parts: DataFrame, least: int) -> DataFrame:
        total = parts.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
        with small_batches(spark):
            total.where(F.col("n") >= least).write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    everything = np.full(1 << (BITS - 3), 255, np.uint8)
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(one_in)) == 0)
    proposed = counted("sample", phrase_counts(sample, longest - 1, everything), max(2, least // (2 * one_in)))
    allowed, before, passes = _bitmap(proposed), None, []
    while True:
        passes.append(counted(f"pass-{len(passes)}", phrase_counts(docs, longest, allowed, before), least))
        failures = _bitmap(passes[-1].where(F.col("words") < longest)) & ~allowed
        if not failures.any():
            return spark.read.schema(COUNTS).parquet(*[f"{folder}/pass-{k}" for k in range(len(passes))])
        allowed, before = allowed | failures, allowed


def _part(start: Column, length: Column) -> Column:
    """So many words of a phrase, from one on; fewer where it ends."""
    return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")


def _scored(counts: DataFrame) -> DataFrame:
    """Every phrase of several words with its weakest cut: ``l``, ``r`` and ``score``."""
    known = counts.select("lang", F.col("phrase").alias("part"), F.col("n").alias("f"))
    scored = counts.where("words > 1").select("lang", "words", "phrase", F.col("n").alias("a"))
    cuts = scored.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumns({"first": _part(F.lit(1), F.col("k")), "rest": _part(F.col("k") + 1, F.col("words"))})
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(known.withColumnRenamed("part", part).withColumnRenamed("f", name), ["lang", part])
    exact = "cast({} as decimal(19,0))".format
    score = F.expr(f"(cast(1000000 as decimal(7,0)) * {exact('a')} * {exact('a')}) div ({exact('l')} * {exact('r')})")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "words", "phrase", "a").agg(weakest).select("lang", "words", "phrase", "a", "cut.*")


def _contained(counts: DataFrame, percent: int) -> DataFrame:
    """Phrases (``lang``, ``phrase``) that occur within a longer phrase at least ``percent`` % of the time."""
    inner = F.expr(
        "flatten(transform(sequence(2, words - 1), s -> transform(sequence(1, words - s + 1), "
        "i -> array_join(slice(split(phrase, ' '), i, s), ' '))))"
    )
    longer = (
        counts.where("words > 2")
        .select("lang", F.explode(inner).alias("phrase"), F.col("n").alias("f"))
        .groupBy("lang", "phrase")
        .agg(F.max("f").alias("f"))
    )
    return counts.join(longer, ["lang", "phrase"]).where(F.col("f") * 100 >= F.col("n") * percent).select("lang", "phrase")


def collocations(
    docs: DataFrame, longest: int = 3, least: int = 10, covered_percent: int = 50, top: int = 2000
) -> DataFrame:
    """The ``top`` collocations of every language, best first.

    A phrase is left out where a longer frequent phrase around it has at least ``covered_percent`` % of
    its occurrences. Returns ``lang``, ``rank``, ``phrase``, its count ``a``, the counts ``l`` and ``r``
    of the two parts at its weakest cut, all words ``n`` of the language, and ``score``, in millionths.
    """
    counts = frequent_phrases(docs, longest, least)
    totals = counts.where("words = 0").select("lang", F.col("n").alias("total"))
    kept = _scored(counts).join(_contained(counts, covered_percent), ["lang", "phrase"], "left_anti")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    rank = F.col("rank").cast("long").alias("rank")
    return best.join(totals, "lang").select("lang", rank, "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
