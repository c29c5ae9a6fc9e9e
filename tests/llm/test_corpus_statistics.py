"""Collocations, neighbour search and the filter audit against plain Python over the same rows."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from screenlens.llm import collocations, filter_audit, neighbours

DOCS = "doc_id long, lang string, text string, phrase string, n long, words string"


def _sentences(rng: random.Random, n: int) -> list[tuple]:
    """Made-up documents: frequent and rare words, set phrases, odd separators, copies, nulls, clashing columns."""
    common = [f"w{i}" for i in range(12)]
    rows = []
    for i in range(n):
        parts = []
        for _ in range(rng.randint(0, 30)):
            parts.append(rng.choice(["New York City", "new  york", "Über\tuns", "a|b", rng.choice(common), f"rare{rng.randint(0, 400)}"]))
            parts.append(rng.choice([" ", " ", " ", "\t ", ". ", "\n", " ", ";"]))
        rows.append((i if i % 9 else None, rng.choice(["en", "fr", "und", None]), "".join(parts), "x", 1, "y"))
    return [*rows, *rows[:5], (None, "en", None, None, None, None), (n, "en", "", None, None, None), (n + 1, "de", "allein", None, None, None)]


def _brute_collocations(rows, longest, least, top):
    words, counts = Counter(), {}
    for _, lang, text, *_ in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, longest + 1):
                for i in range(len(found) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(found[i : i + size])] += 1
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= least}
        covered = {
            p[i : i + s]
            for p, a in frequent.items()
            for s in range(2, len(p))
            for i in range(len(p) - s + 1)
            if 100 * a >= 50 * f[p[i : i + s]]
        }
        scored = []
        for p, a in frequent.items():
            if len(p) > 1 and p not in covered:
                cuts = [(10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
                score, _, left, right = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("longest", [3, 4])
def test_collocations_equal_a_plain_count(spark, longest):
    rows = _sentences(random.Random(longest), 300)
    docs = spark.createDataFrame(rows, DOCS)
    got = sorted(tuple(r) for r in collocations.collocations(docs, longest=longest, top=40).collect())
    assert got == _brute_collocations(rows, longest, 10, 40)
    assert got


def test_the_sample_never_changes_the_counts(spark):
    docs = spark.createDataFrame(_sentences(random.Random(8), 200), DOCS)
    every, few = (
        sorted(tuple(r) for r in collocations.frequent_phrases(docs, one_in=one_in).collect()) for one_in in (1, 10**9)
    )
    assert every == few


def test_collocation_scores_pass_64_bits(spark):
    big = 3 * 10**9
    counts = spark.createDataFrame(
        [("en", 1, "a", big), ("en", 1, "b", big + 7), ("en", 2, "a b", big - 1)], collocations.COUNTS
    )
    row = collocations._scored(counts).first()
    assert row["score"] == 10**6 * (big - 1) ** 2 // (big * (big + 7))


def test_collocations_of_an_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], DOCS)).collect() == []


VECTORS = "vec_id long, embedding array<float>, score double, id long"


def _nearest(rows, is_query, k):
    usable = {}
    for i, v, *_ in rows:
        if i is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v):
            v = list(np.float32(v).astype(float))
            usable[i] = min(usable.get(i, v), v)
    out = {}
    for q, v in usable.items():
        if is_query(q):
            scores = [(-sum(a * b for a, b in zip(v, w)), i) for i, w in usable.items() if i != q]
            out[q] = [(i, -s) for s, i in sorted(scores)[:k]]
    return out


def _found(frame):
    out = {}
    for r in sorted(frame.collect()):
        assert r["rank"] == len(out.setdefault(r["query_id"], [])) + 1
        out[r["query_id"]].append((r["vec_id"], r["score"]))
    return out


def test_neighbours_of_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, float(i % 3), 0.5], None, 7) for i in range(30)]
    rows += [(100, None, None, 1), (120, [0.0, 0.0, 0.0], None, 1), (140, [nan, 1.0, 1.0], None, 1), (160, [inf, 1.0, 1.0], None, 1)]
    rows += [(180, [1.0, None, 1.0], None, 1), (200, [2.0, 1.0], None, 1), (None, [1.0, 1.0, 1.0], None, 1), (20, [0.5, 0.0, 0.5], None, 1)]
    got = neighbours.nearest_neighbours(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 20 == 0, k=5)
    assert _found(got) == _nearest(rows, lambda i: i % 20 == 0, 5)


def test_neighbours_of_few_and_no_vectors(spark):
    two = spark.createDataFrame([(0, [1.0, 0.0], None, None), (1, [0.5, 0.5], None, None)], VECTORS)
    assert _found(neighbours.nearest_neighbours(two, F.col("vec_id") == 0)) == {0: [(1, 0.5)]}
    assert neighbours.nearest_neighbours(two.limit(0), F.col("vec_id") == 0).collect() == []


def test_neighbour_recall_on_vectors_of_differing_length(spark):
    """Random directions are the hardest case; a group of equal vectors is as hot as a third of the rows."""
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(6000, 48)) * rng.uniform(0.5, 2, size=(6000, 1))
    vectors[::3] = vectors[0]
    rows = [(i, v.astype("f4").tolist(), None, None) for i, v in enumerate(vectors)]
    found = _found(neighbours.nearest_neighbours(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 60 == 1, k=10))
    stored = vectors.astype("f4").astype(float)
    caught = []
    for q, near in found.items():
        scores = stored @ stored[q]
        scores[q] = -np.inf
        caught.append(len({i for i, _ in near} & set(np.lexsort((np.arange(6000), -scores))[:10])) / 10)
    assert len(found) == 100
    assert np.mean(caught) >= 0.9


def _brute_audit(docs, failing, good, toxic):
    out = []
    for part in {p for _, p in docs}:
        ids = {i for i, p in docs if p == part}
        removed_by = Counter()
        rows = []
        for order in permutations(sorted(failing)):
            left = set(ids)
            for step, name in enumerate(order, 1):
                fails = failing[name] & ids
                gone = left & fails
                left -= gone
                removed_by[name] += len(gone)
                others = set().union(*[failing[x] for x in failing if x != name])
                rows.append(("".join(order), step, name, len(left), len(gone), len(fails - gone), len(fails - others), len(gone & good), len(gone & toxic)))
        out += [(part, order, step, *rest, removed_by[name]) for order, step, name, *rest in rows]
    return sorted(out)


def test_audit_equals_filtering_in_every_order(spark):
    rng = random.Random(4)
    docs = [(i, rng.choice("xyz")) for i in range(200)]
    failing = {name: {i for i in range(210) if rng.random() < share} for name, share in zip("ABCD", (0.5, 0.3, 0.1, 0), strict=True)}
    good, toxic = ({i for i in range(200) if rng.random() < 0.4} for _ in range(2))
    labels = spark.createDataFrame(
        [(i, int(i in good), int(i in toxic), "p") for i in range(150, 200)] + [(i, 1, None, "p") for i in good if i < 150]
        + [(i, None, 1, "p") for i in toxic if i < 150] + [(None, 1, 1, "p")],
        "doc_id long, quality int, toxic int, part string",
    )
    tables = {name: spark.createDataFrame([(i,) for i in ids], "doc_id long") for name, ids in failing.items()}
    got = filter_audit.audit(spark.createDataFrame([*docs, docs[0], (None, "x")], "doc_id long, part string"), tables, labels)
    assert sorted(tuple(r) for r in got.collect()) == _brute_audit(docs, failing, good, toxic)


def test_text_failures_equal_plain_rules(spark):
    word = " ".join(f"v{i}" for i in range(100))
    texts = {
        0: None, 1: "", 2: word, 3: word, 4: word + " x", 5: " ".join(["v"] * 21 + [f"v{i}" for i in range(79)]),
        6: "A" * 11 + "b" * 89, 7: "A" * 10 + "é" * 90, 8: "cost $5", 9: word.replace("v0", "V0"), 10: "a ^ b",
    }
    rows = [(i, "en" if i % 2 else None, t, None, None, None) for i, t in texts.items()]
    docs, failing = filter_audit.text_failures(spark.createDataFrame(rows, DOCS))
    first = {}
    expected = {name: set() for name in "ABCDE"}
    for i, text in texts.items():
        text = text or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        expected["A"] |= {i} if len(found) < 100 else set()
        expected["B"] |= {i} if 100 * len(set(found)) < 80 * len(found) else set()
        expected["C"] |= {i} if 100 * len(re.findall("[A-Z]", text)) > 10 * len(text) else set()
        expected["D"] |= {i} if re.search(r"[#$%&*|]", text) else set()
        expected["E"] |= {i} if first.setdefault(text, i) != i else set()
    assert {name: {r[0] for r in ids.collect()} for name, ids in failing.items()} == expected
    assert sorted(tuple(r) for r in docs.collect()) == [(i, "en" if i % 2 else "") for i in texts]
    empty = spark.createDataFrame([], DOCS)
    docs, failing = filter_audit.text_failures(empty)
    assert filter_audit.audit(docs, failing, spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect() == []
