"""Exact byte-pair encoding by dynamic programming over the prefixes of a word, and decoding.

Byte-pair encoding gives every prefix of a word one encoding, so it has one last token. An automaton
over the vocabulary reports all tokens that end at a position, longest first. The last token is the
one whose predecessor, the last token of the prefix before it, can stand next to it: merging the two
strings would not join pieces across their border. Back-pointers from the end give the ids, in time
linear in the word's length.

Words repeat, so each Python worker keeps the encodings of recent words in a store of bounded size.

Defined cases: a null text counts as empty and gives no ids; text of any length is encoded whole;
strings of added tokens inside a text become those tokens, as in the tokenizers library; repeated
rows are encoded alike; other columns aren't read.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Stands for the end-of-word suffix; byte-level words never hold this character.
WORD_END = "\ue000"
KEPT_WORDS = 300_000


class RecentStore:
    """A dictionary of bounded size that forgets what was not used for a while."""

    def __init__(self, size: int = KEPT_WORDS):
        self.size, self.new, self.old = size, {}, {}

    def get(self, key):
        value = self.new.get(key)
        if value is None and (value := self.old.get(key)) is not None:
            self.put(key, value)
        return value

    def put(self, key, value) -> None:
        if len(self.new) >= self.size:
            self.old, self.new = self.new, {}
        self.new[key] = value


class PairEncoder:
    """Encodes pre-split words of a byte-pair vocabulary."""

    def __init__(self, vocab: dict[str, int], merges: list, suffix: str = ""):
        self.suffix = suffix
        self.ids = {self._marked(t): i for t, i in vocab.items()}
        self.rank: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}  # token: rank of its merge, left and right part
        for rank, pair in enumerate(merges):
            left, right = (self._marked(x) for x in (pair.split(" ") if isinstance(pair, str) else pair))
            a, b = self.ids[left], self.ids[right]
            self.rank[a, b] = rank
            self.made.setdefault(self.ids[left + right], (rank, a, b))
        self.automaton = ahocorasick.Automaton()
        for token, i in self.ids.items():
            if i in self.made or len(token.removesuffix(WORD_END)) == 1:
                self.automaton.add_word(token, (i, len(token)))
        self.automaton.make_automaton()
        self.fits: dict[tuple[int, int], bool] = {}

    def _marked(self, token: str) -> str:
        return token[: -len(self.suffix)] + WORD_END if self.suffix and token.endswith(self.suffix) else token

    def compatible(self, a: int, b: int) -> bool:
        """Whether merging the strings of a and b would leave the border between them open.

        Undo the merges of both tokens, latest first. The pieces at the border must at no time have
        had a merge due before the one just undone. Of equal merges the left one comes first.
        """
        due, base = len(self.rank), (-1, 0, 0)
        while True:
            rank = self.rank.get((a, b))
            if rank is not None and rank < due:
                return False
            of_a, of_b = self.made.get(a, base), self.made.get(b, base)
            if of_a[0] < 0 and of_b[0] < 0:
                return True
            if of_a[0] > of_b[0]:
                due, a = of_a[0], of_a[2]
            else:
                due, b = of_b[0] + 1, of_b[1]

    def encode(self, word: str) -> list[int]:
        """The ids of one word, by the last token of each of its prefixes."""
        text = word + WORD_END if self.suffix else word
        last: list[tuple[int, int] | None] = [None] * (len(text) + 1)
        fits = self.fits
        for end, (token, length) in self.automaton.iter(text):
            end += 1
            if last[end] is not None:
                continue  # matches come longest first, and only one of them fits
            start = end - length
            if start:
                if last[start] is None:
                    continue
                pair = last[start][0], token
                fit = fits.get(pair)
                if fit is None:
                    if len(fits) > 2_000_000:
                        fits.clear()
                    fit = fits[pair] = self.compatible(*pair)
                if not fit:
                    continue
            last[end] = token, start
        ids, at = [], len(text)
        while at:
            token, at = last[at]
            ids.append(token)
        return ids[::-1]


class TextCodec:
    """Encodes and decodes whole texts with a tokenizer file whose pre-tokenizer drops white space."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        library = Tokenizer.from_file(path)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        self.pairs = PairEncoder(model["vocab"], model["merges"], model.get("end_of_word_suffix") or "")
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.added_pattern = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) or "(?!)")
        self.strings = {i: t for t, i in (*model["vocab"].items(), *self.added.items())}
        self.seen = RecentStore()

    def _encode_chunk(self, chunk: str) -> tuple[int, ...]:
        text = self.normalizer.normalize_str(chunk) if self.normalizer else chunk
        return tuple(i for word, _ in self.splitter.pre_tokenize_str(text) for i in self.pairs.encode(word))

    def _encode_plain(self, text: str, ids: list[int]) -> None:
        seen = self.seen
        for chunk in text.replace("\n", " ").split(" "):
            found = seen.new.get(chunk)
            if found is None:
                found = seen.get(chunk)
                if found is None:
                    found = self._encode_chunk(chunk)
                    if len(chunk) <= 100:
                        seen.put(chunk, found)
            ids.extend(found)

    def encode(self, text: str | None) -> list[int]:
        ids: list[int] = []
        at = 0
        for match in self.added_pattern.finditer(text or ""):
            self._encode_plain(text[at : match.start()], ids)
            ids.append(self.added[match[0]])
            at = match.end()
        self._encode_plain((text or "")[at:], ids)
        return ids

    def decode(self, ids: list[int]) -> str:
        """The tokens' strings with a space between, as the library does for a file without a decoder."""
        return " ".join(map(self.strings.__getitem__, ids))


@lru_cache(maxsize=2)
def codec(path: str) -> TextCodec:
    """One codec per worker process and file."""
    return TextCodec(path)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per document: ``doc_id``, ``n_tokens`` and ``ids``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(tokenizer_file)
        for rows in _slices(batches):
            ids = [own.encode(text.as_py()) for text in rows.column("text")]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(map(len, ids), pa.int64()), pa.array(ids, pa.list_(pa.int32()))],
                ["doc_id", "n_tokens", "ids"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(encode, "doc_id long, n_tokens long, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per encoded document: ``doc_id`` and the ``text`` of its ids; null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(tokenizer_file)
        for rows in _slices(batches):
            texts = [own.decode(ids.as_py() or []) for ids in rows.column("ids")]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    rows = encoded.select(F.col("doc_id").cast("long").alias("doc_id"), "ids")
    return rows.mapInArrow(decode, "doc_id long, text string")


def encoding_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per document: ``doc_id``, ``n_tokens``, and digests of its decimal ids and its decoded text."""
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(tokenizer_file)
        for batch in batches:
            counts, ids_digests, text_digests = [], [], []
            for text in batch.column("text"):
                ids = own.encode(text.as_py())
                counts.append(len(ids))
                ids_digests.append(hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
                text_digests.append(hashlib.sha256(own.decode(ids).encode()).hexdigest())
            yield pa.record_batch([batch.column("doc_id"), counts, ids_digests, text_digests], schema=schema)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
