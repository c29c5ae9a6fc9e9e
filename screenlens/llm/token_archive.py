"""A compressed archive of token ids that many tasks can decode at once.

Texts are encoded with a tokenizer file and every document ends with an end id. Ids are compressed
by a static range asymmetric numeral system: all blocks of a segment share one frequency table, and
each block interleaves ``LANES`` coders whose words lie in one stream.

A file holds segments one after another. A segment is::

    header   counts and sizes, as little-endian 64-bit integers (see HEADER)
    symbols  the ids in use, ascending, and their frequencies, which sum to 2 ** scale
    index    doc_id and number of ids of every document, in order
    blocks   per block a checkpoint: the final coder states, where its words start, a CRC-32 of its ids
    words    the coders' 32-bit words

A reader needs only a segment's offset and length to decode it, and the checkpoints let it start at
any block. Documents lie in ascending order of ``doc_id`` within a file and from file to file.

Defined cases: a null text counts as empty and leaves just the end id; documents without a doc_id
come first; an empty table gives an archive without segments; repeated rows are stored again; texts
of any length are kept whole, spread over as many blocks as they need.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from screenlens.llm.folders import attempt_file, new_folder, read_range, write_file

LANES = 32
BLOCK_IDS = 1 << 16
SEGMENT_IDS = 1 << 22
LOW = np.uint64(1 << 31)  # a coder's state stays in [2 ** 31, 2 ** 63)
WORD = np.uint64(32)
HEADER = struct.Struct("<8q")  # ids, documents, symbols, scale, blocks, steps a block, words, unused
NO_ID = np.iinfo(np.int64).min
SPACE = "\u0120"  # how byte-level vocabularies write a space
PORTION = 1 << 24  # bytes of text encoded at once
READ_TASKS = 20_000


def frequencies(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """Scale counts so that they sum to a power of two with at least one for each symbol."""
    scale = min(24, max(12, int(len(counts)).bit_length() + 3))
    freq = np.maximum(1, counts * ((1 << scale) - len(counts)) // counts.sum())
    freq[np.argmax(freq)] += (1 << scale) - freq.sum()
    return freq, scale


def pack(ids: np.ndarray, doc_ids: np.ndarray, lengths: np.ndarray) -> bytes:
    """One segment: the ids of whole documents or parts of them."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    freq, scale = frequencies(counts[symbols])
    code = np.zeros(len(counts), np.int32)
    code[symbols] = np.arange(len(symbols))
    blocks = -(-len(ids) // BLOCK_IDS)
    steps = -(-len(ids) // (blocks * LANES))
    grid = np.full(blocks * steps * LANES, np.argmax(freq), np.int32)
    grid[: len(ids)] = code[ids]
    # rows: steps; columns: the lanes of all blocks, so one numpy call moves every coder on
    grid = grid.reshape(blocks, steps, LANES).transpose(1, 0, 2).reshape(steps, -1)
    freq = freq.astype(np.uint64)
    start = np.cumsum(freq) - freq
    limit = (LOW >> np.uint64(scale) << WORD) * freq
    state = np.full(blocks * LANES, LOW)
    words, full = np.empty(grid.shape, np.uint32), np.empty(grid.shape, bool)
    for i in range(steps - 1, -1, -1):
        symbol = grid[i]
        f = freq[symbol]
        over = full[i] = state >= limit[symbol]
        words[i] = state  # the low 32 bits
        state = np.where(over, state >> WORD, state)
        high = state // f
        state = (high << np.uint64(scale)) + (state - high * f) + start[symbol]
    words = words.reshape(steps, blocks, LANES).transpose(1, 0, 2)
    full = full.reshape(steps, blocks, LANES).transpose(1, 0, 2)
    n_words = full.sum(axis=(1, 2))
    padded = np.pad(ids.astype("<u4"), (0, blocks * steps * LANES - len(ids))).reshape(blocks, -1)
    sums = np.array([zlib.crc32(b) for b in padded], "<u4")
    stream = words[full].astype("<u4").tobytes()
    return b"".join(
        (
            HEADER.pack(len(ids), len(doc_ids), len(symbols), scale, blocks, steps, len(stream) // 4, 0),
            symbols.astype("<u4").tobytes(),
            freq.astype("<u4").tobytes(),
            doc_ids.astype("<i8").tobytes(),
            lengths.astype("<i8").tobytes(),
            state.astype("<u8").tobytes(),
            (np.cumsum(n_words) - n_words).astype("<i8").tobytes(),
            sums.tobytes(),
            stream,
        )
    )


def unpack(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids, doc_ids and document lengths of one segment; raises an error on a wrong checksum."""
    n_ids, n_docs, n_symbols, scale, blocks, steps, n_words, _ = HEADER.unpack_from(data)
    at = HEADER.size

    def take(kind: str, n: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(data, kind, n, at)
        at += found.nbytes
        return found

    symbols, freq = take("<u4", n_symbols), take("<u4", n_symbols).astype(np.uint64)
    doc_ids, lengths = take("<i8", n_docs), take("<i8", n_docs)
    state, first, sums = take("<u8", blocks * LANES).astype(np.uint64), take("<i8", blocks), take("<u4", blocks)
    stream = np.append(take("<u4", n_words), np.uint32(0)).astype(np.uint64)
    start = np.cumsum(freq) - freq
    slots = np.repeat(np.arange(n_symbols, dtype=np.int32), freq.astype(np.int64))
    mask, scale = np.uint64((1 << scale) - 1), np.uint64(scale)
    out = np.empty((steps, blocks * LANES), np.int32)
    next_word = first.copy()
    for i in range(steps):
        slot = state & mask
        symbol = out[i] = slots[slot]
        state = freq[symbol] * (state >> scale) + slot - start[symbol]
        low = (state < LOW).reshape(blocks, LANES)
        order = np.cumsum(low, axis=1)
        # damaged data can point past the end; its checksums will tell
        word = stream[np.minimum(np.where(low, next_word[:, None] + order - 1, n_words), n_words)].ravel()
        state = np.where(low.ravel(), (state << WORD) | word, state)
        next_word += order[:, -1]
    grid = symbols[out.reshape(steps, blocks, LANES).transpose(1, 0, 2).reshape(blocks, -1)]
    ids = grid.reshape(-1)[:n_ids].copy()
    grid.reshape(-1)[n_ids:] = 0
    if any(zlib.crc32(b) != s for b, s in zip(np.ascontiguousarray(grid), sums, strict=True)):
        raise ValueError("a block's checksum doesn't fit its ids")
    return ids, doc_ids, lengths


class IdEncoder:
    """Encodes texts with a byte-level tokenizer file, every distinct word of a batch once.

    Such a tokenizer never joins a space that stands before another character to what precedes it,
    so a text can be cut there. Arrow cuts the texts into words and numbers the distinct ones, the
    library encodes these in a row, and numpy puts the ids of all texts together. Texts with a run
    of white space or the string of an added token go to the library whole.
    """

    white = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        added = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.whole = "|".join([f" {self.white}", rf"{self.white} \z", *map(re.escape, added)])
        vocabulary = self.library.get_vocab()
        self.opens_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens_word[[i for t, i in vocabulary.items() if t.startswith(SPACE)]] = True

    def _ids(self, text: str) -> list[int]:
        # one text a call: a batch would start more threads than the task has cores
        return self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each with the end id after it, and how many each text has."""
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, self.whole)
        words = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        first = words.offsets.to_numpy()[:-1] - words.offsets[0].as_py()
        later = np.ones(len(words.flatten()), bool)
        later[first] = False
        # the empty word, a space at a text's end, comes first: there it can't touch other white space
        numbered = pa.concat_arrays([pa.array([""]), words.flatten().filter(pa.array(later))]).dictionary_encode()
        listed = numbered.dictionary.to_pylist()
        joined = (" " + " ".join(listed[k : k + 500]) for k in range(0, len(listed), 500))
        distinct = np.concatenate([np.array(self._ids(some), "<u4") for some in joined])
        starts = np.flatnonzero(self.opens_word[distinct])
        if len(starts) != len(listed):
            raise ValueError("the tokenizer doesn't start every word with a token of its own")
        # no space stands before a text's first word, so it has an entry of its own, and so has the end id
        openings = [*map(self._ids, pc.if_else(whole, texts, pc.list_element(words, 0)).to_pylist()), [end_id]]
        ids = np.concatenate([distinct, np.fromiter(chain.from_iterable(openings), "<u4")])
        size = np.concatenate([np.diff(starts, append=len(distinct)), np.fromiter(map(len, openings), np.int64)]).astype(np.int32)
        entry = np.empty(len(later), np.int32)
        entry[later] = numbered.indices.to_numpy()[1:]
        entry[first] = len(starts) + np.arange(len(texts))
        entry = np.insert(entry, [*first[1:], len(entry)], len(size) - 1)
        start, sizes = np.cumsum(size, dtype=np.int32) - size, size[entry]
        ends = np.cumsum(sizes, dtype=np.int32)
        at = np.repeat(start[entry] - ends + sizes, sizes)
        at += np.arange(len(at), dtype=np.int32)
        return ids[at], np.diff(ends[entry == len(size) - 1].astype(np.int64), prepend=0)


def steps(total: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Cut a running total where it passes another ``most``: the first row of each part and the one after it."""
    cuts = (np.flatnonzero(np.diff(total // most)) + 1).tolist()
    return pairwise([0, *cuts, len(total)])


def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches where their texts pass another ``PORTION`` bytes."""
    for batch in batches:
        if batch.num_rows:
            size = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()
            for start, end in steps(np.cumsum(size, dtype=np.int64), PORTION):
                yield batch.slice(start, end - start)


@lru_cache(maxsize=2)
def id_encoder(path: str) -> IdEncoder:
    return IdEncoder(path)


def write_archive(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 0) -> DataFrame:
    """Encode documents into an archive and return its list of segments.

    Columns: ``file_no``, ``segment_no``, ``address``, ``start``, ``length`` (bytes), ``n_ids``. The
    list is also kept as Parquet in the folder, so the archive can be read in a later session.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = id_encoder(tokenizer_file)
        number = TaskContext.get().partitionId()
        address, made = attempt_file(folder, ".ids"), []

        def segments() -> Iterator[bytes]:
            parts, size, at = [], 0, 0

            def packed() -> bytes:
                nonlocal at, size
                data = pack(*map(np.concatenate, zip(*parts, strict=True)))
                made.append((at, len(data), size))
                at += len(data)
                parts.clear()
                size = 0
                return data

            for batch in portions(batches):
                ids, lengths = encoder.encode(batch.column("text"), end_id)
                doc_ids = pc.fill_null(batch.column("doc_id"), NO_ID).to_numpy()
                ends = np.cumsum(lengths)
                for start, end in steps(ends, SEGMENT_IDS):
                    some = ids[ends[start] - lengths[start] : ends[end - 1]]
                    if parts and size + len(some) > SEGMENT_IDS:
                        yield packed()
                    parts.append((some, doc_ids[start:end], lengths[start:end]))
                    size += len(some)
            if parts:
                yield packed()

        write_file(address, segments())
        for k, (start, length, n_ids) in enumerate(made):
            yield pa.RecordBatch.from_pydict(
                {"file_no": [number], "segment_no": [k], "address": [address], "start": [start], "length": [length], "n_ids": [n_ids]}
            )

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
    listed = ordered.sortWithinPartitions("doc_id").mapInArrow(
        encode, "file_no long, segment_no long, address string, start long, length long, n_ids long"
    )
    listed.write.parquet(f"{folder}/segments")
    return docs.sparkSession.read.parquet(f"{folder}/segments")


def read_archive(segments: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids_crc32``.

    Segments are spread over up to ``READ_TASKS`` tasks, each of which decodes one segment at a time.
    """
    before = Window.orderBy("file_no", "segment_no").rowsBetween(Window.unboundedPreceding, -1)
    placed = segments.withColumn("before", F.coalesce(F.sum("n_ids").over(before), F.lit(0).cast("long")))
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, doc_ids, lengths = unpack(read_range(row["address"], row["start"], row["length"]))
                ends, raw = np.cumsum(lengths), memoryview(ids.astype("<u4").tobytes())
                starts = ends - lengths
                sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pa.record_batch(
                    [pa.array(doc_ids, mask=doc_ids == NO_ID), starts + row["before"], lengths, sums], schema=schema
                )

    # a number of its own keeps Spark from joining these few, small rows into one task
    return placed.repartition(min(READ_TASKS, max(1, segments.count()))).mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def archive_documents(spark: SparkSession, docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write documents to a new archive and read their ids back from it."""
    return read_archive(write_archive(docs, tokenizer_file, new_folder(spark, "token-archive")))
