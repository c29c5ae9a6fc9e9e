"""Encoders against the tokenizers library, on texts made up here."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from screenlens.llm import bpe, token_archive


def _file(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    letters = "abcdehinorst   \n\té'1.,ßΣİ\x1c\u0085 🤦"
    made = ["".join(rng.choice(letters) for _ in range(rng.randrange(120))) for _ in range(400)]
    gaps = [" "] * 9 + ["\n", "\n\n", "\t", "\u3000"]
    prose = ["".join(rng.choice(gaps) + rng.choice(["ab", "é1", "don't", "x,", ""]) for _ in range(9)) for _ in range(900)]
    return [None, "", "  ", "x<|endoftext|>  y", "a   b \n ", "x\n ", "\nx y", "zz" * 3000, *made, *prose]


def test_codec_equals_the_library(spark, texts):
    path = _file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = bpe.encode_documents(docs, path)
    expected = {k: library.encode(t or "", add_special_tokens=False).ids for k, t in enumerate(texts)}
    assert {r.doc_id: r.ids for r in encoded.collect()} == expected
    decoded = {r.doc_id: r.text for r in bpe.decode_documents(encoded, path).collect()}
    assert decoded == {k: library.decode(ids, skip_special_tokens=False) for k, ids in expected.items()}


def test_archive_returns_the_ids_in_order(spark, texts):
    path = _file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(1000 - k, t) for k, t in enumerate(texts)], "doc_id long, text string").repartition(5)
    found = {r.doc_id: tuple(r)[1:] for r in token_archive.archive_documents(spark, docs, path).collect()}
    start = 0
    for doc_id, text in sorted((1000 - k, t) for k, t in enumerate(texts)):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert found[doc_id] == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
