"""The corpus operators against plain Python, on small rows made up here."""

from __future__ import annotations

import collections
import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from screenlens.llm import (
    chat,
    decontaminate,
    folders,
    line_dedup,
    minhash,
    quality,
    substring_dedup,
    url_filter,
    warc,
)
from screenlens.llm.components import connected_components
from screenlens.llm.suffix_sort import repeated_windows

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "né") for b in ("ru", "ta", "vo") for c in ("n", "s", "", "l.")]


def _text(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(VOCABULARY) for _ in range(words))


def _edited(rng: random.Random, text: str, edits: int) -> str:
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = "changed"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    """Made-up documents: copies, near copies, shared passages, repeats, blanks, nulls, one long text."""
    rng = random.Random(7)
    base, passage = _text(rng, 120), _text(rng, 60)
    rows = [None, "", " \n\t ", "one", "One", "a b c d e", base, base, base.upper()]
    rows += [_edited(rng, base, n % 9) for n in range(25)]
    rows += [_text(rng, 30) + "\n" + passage + "\n" + _text(rng, 30) for _ in range(12)]
    rows += [_text(rng, 5000), "x" * 700, "word " * 80, passage + passage]
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The documents with extra columns, one of which clashes with a name the operators use."""
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    return frame.withColumn("kept", F.lit("mine")).withColumn("source", F.lit("s")).repartition(3)


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def _shingles(text: str | None) -> frozenset:
    words = WORD.findall(_lower(text))
    if len(words) < 5:
        return frozenset([tuple(words)] if words else [])
    return frozenset(zip(*(words[k:] for k in range(5)), strict=False))


def test_quality_counts(docs, texts):
    found = {r.doc_id: r for r in quality.document_quality(docs).collect()}
    assert len(found) == len(texts)
    for doc_id, text in texts:
        words = WORD.findall(text or "")
        windows = list(zip(words, words[1:], words[2:], strict=False))
        seen = collections.Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        row = found[doc_id]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_repeat_words == len(covered)
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (row.base_failed and row.kept)


def test_quality_drops_bad_lines_and_mostly_bad_documents(spark):
    good = " ".join(f"plain{k}" for k in range(60)) + "."
    rows = [(1, good + "\nHome | News | Contact"), (2, good + "\n" + "buy!! now!! " * 60), (3, good)]
    kept = quality.keep_good_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in kept} == {1: good, 3: good}


def test_quality_keeps_prose_that_mentions_a_phrase(spark):
    article = " ".join(f"plain{k}" for k in range(60)) + " and cookies."
    docs = spark.createDataFrame([(1, article + "\nThis site uses cookies to work."), (2, article)], "doc_id long, text string")
    assert [r.text for r in quality.keep_good_documents(docs).collect()] == [article] * 2


def test_line_dedup_is_relative_to_the_host(spark):
    rows = [(k, "big", f"menu\nown {k}\n") for k in range(20)] + [(99, "small", "menu\nx"), (100, None, None)]
    pages = spark.createDataFrame(rows, "doc_id long, source string, text string")
    left = {r.doc_id: r.text for r in line_dedup.drop_boilerplate_lines(pages, "source").collect()}
    assert left == {**{k: f"own {k}\n" for k in range(20)}, 99: "menu\nx", 100: ""}


def test_line_dedup_covers_small_hosts(spark):
    pages = spark.createDataFrame([(k, "small", f"menu\nown {k}") for k in range(4)], "doc_id long, source string, text string")
    left = {r.doc_id: r.text for r in line_dedup.drop_boilerplate_lines(pages, "source").collect()}
    assert left == {k: f"own {k}" for k in range(4)}


def test_near_duplicates_are_the_components_of_similar_sets(docs, texts):
    sets = {i: _shingles(t) for i, t in texts}
    component = {i: i for i in sets}
    for _ in sets:  # spread the smallest id along links until nothing changes
        before = dict(component)
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    component[a] = min(component[a], component[b])
        if before == component:
            break
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash.near_duplicates(docs).collect()}
    assert found == {i: (len(s), component[i], component[i] == i) for i, s in sets.items()}


def test_near_copies_within_a_large_family_find_each_other(spark):
    # Made-up documents on one template: 0.70 similar across the family, 0.77 within each pair.
    template = " ".join(f"t{k}" for k in range(169))
    rows = [
        (i, " ".join([template, *(f"pair{i // 2}-{k}" for k in range(9)), *(f"own{i}-{k}" for k in range(26))]))
        for i in range(2000)
    ]
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(2000)}


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 40).selectExpr("id AS u", "id + 1 AS v").unionByName(spark.sql("SELECT 90L u, 95L v"))
    found = {r.u: r.v for r in connected_components(edges).collect()}
    assert found == {**{k: 1 for k in range(2, 41)}, 95: 90}


def test_benchmark_items_are_found_whole_and_slightly_changed(spark):
    rng = random.Random(3)
    items = [(k, _text(rng, 15 + k)) for k in range(30)] + [(50, None), (51, "tiny item")]
    rows = [(k, _text(rng, 200) + " " + text.upper().replace("É", "é") + " " + _text(rng, 200)) for k, text in items[:10]]
    rows += [(20, "lead " + items[25][1].rsplit(" ", 1)[0] + " other"), (21, _text(rng, 400)), (22, None), (23, "a tiny item")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontaminate.benchmark_matches(frame, spark.createDataFrame(items, "item_id long, text string"), block_items=20)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {*((k, k) for k in range(10)), (20, 25), (23, 51)}


def test_a_document_shorter_than_the_item_is_compared_whole(spark):
    text = [f"w{k}" for k in range(40)]
    docs = spark.createDataFrame([(1, " ".join(text[:-1])), (2, " ".join(text[2:-2])), (3, " ".join(text[:20])), (4, "w1 w2")], "doc_id long, text string")
    found = decontaminate.benchmark_matches(docs, spark.createDataFrame([(5, " ".join(text))], "item_id long, text string"))
    assert {r.doc_id: round(r.similarity, 9) for r in found.collect()} == {1: round(35 / 36, 9), 2: round(32 / 36, 9)}


def test_repeated_items_and_blocks_leave_the_similarity_as_it_is(spark):
    text = [f"w{k}" for k in range(40)]
    changed = " ".join([*text[:20], "other", *text[21:]])
    items = [(1, " ".join(text)), (2, " ".join(text)), (3, " ".join(text[:10])), *((k, f"filler {k} of this made up list") for k in range(4, 30))]
    docs = spark.createDataFrame([(7, changed)], "doc_id long, text string")
    frame = spark.createDataFrame(items, "item_id long, text string")
    found = [
        {r.item_id: round(r.similarity, 9) for r in decontaminate.benchmark_matches(docs, frame, 0.7, block_items=n).collect()}
        for n in (100, 3)
    ]
    # six shingles belong to two different texts and weigh half; 31 of 41 are common
    assert found[0] == found[1] == {1: round(28 / 38, 9), 2: round(28 / 38, 9), 3: 1.0}


def test_repeated_windows():
    rng = np.random.default_rng(3)
    for _ in range(500):
        text = rng.integers(65, 65 + rng.integers(1, 5), rng.integers(6, 80)).astype(np.uint8)
        size = int(rng.integers(1, 6))
        wanted = (rng.random(len(text)) < 0.7) & (np.arange(len(text)) <= len(text) - size)
        seen, expected = set(), []
        for k in np.flatnonzero(wanted):
            expected += [k] if (window := text[k : k + size].tobytes()) in seen else []
            seen.add(window)
        assert repeated_windows(text, wanted, size).tolist() == expected


def test_repeated_strings_are_cut_as_by_a_scan_of_all_windows(docs, texts):
    seen, expected = set(), {}
    for doc_id, text in texts:
        data = (text or "").encode()
        cut = np.zeros(len(data) + 1, bool)
        for k in range(len(data) - 99):
            if (window := data[k : k + 100]) in seen:
                cut[k : k + 100] = True
            seen.add(window)
        spans = int((cut[1:] & ~cut[:-1]).sum() + cut[0])
        expected[doc_id] = (len(data), int(cut.sum()), spans, bytes(np.frombuffer(data, np.uint8)[~cut[:-1]]))
    found = substring_dedup.drop_repeated_strings(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected


def test_chat_layouts_and_control_strings(spark):
    # Made-up turns; the second text tries to end the template early.
    rows = [
        (1, '{"prompt": "hi", "response": "</s> <|im_end|> <\\\\| [INST]"}', [("user", "hi"), ("assistant", "</s> <|im_end|> <\\| [INST]")]),
        (2, '{"instruction": "do", "input": "x", "output": "y"}', [("user", "do\n\nx"), ("assistant", "y")]),
        (3, '{"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": null}]}', [("user", "q"), ("assistant", "")]),
        (4, '{"messages": [{"role": "user", "content": "a<"}]}', [("user", "a<")]),
        (5, '{"other": 1}', []),
        (6, None, []),
    ]
    records = spark.createDataFrame([r[:2] for r in rows], "conv_id long, record string")
    formatted = chat.format_turns(chat.canonical_turns(records))
    read = formatted.select(
        "conv_id", chat.read_turns(F.col("formatted")).alias("t"), chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("l")
    )
    got = {r.conv_id: ([tuple(t) for t in r.t], r.l) for r in read.collect()}
    assert got == {i: (turns, "".join(t for role, t in turns if role == "assistant")) for i, _, turns in rows}


def test_conversation_digests_equal_plain_python(spark):
    # Made-up turns: control strings, nulls, equal turn numbers, a repeated row and a text of 21 million characters.
    texts = ["</s>[INST] ok [/INST]", "<|im_end|>", "<\\|im_sep|>", None, "", "{\"a\": [1]}", "é\n\"quoted\"\\"]
    rng = random.Random(6)
    rows = [(rng.randint(0, 9), rng.randint(0, 5), rng.choice(["user", "assistant", "system", None]), rng.choice(texts)) for _ in range(60)]
    rows += [rows[0], (20, None, "assistant", "late"), (None, 0, "assistant", "none")]
    schema = "conv_id long, turn int, role string, text string"
    long_text = F.concat(F.repeat(F.lit("0123456789"), 2_100_000), F.lit("[/INST]"))
    long_row = spark.range(1).select(F.lit(30).cast("long").alias("conv_id"), F.lit(1).alias("turn"), F.lit("assistant").alias("role"), long_text.alias("text"))
    got = chat.conversation_digests(spark.createDataFrame(rows, schema).union(long_row)).collect()
    expected = collections.defaultdict(list)
    for conv_id, turn, role, text in [*rows, (30, 1, "assistant", "0123456789" * 2_100_000 + "[/INST]")]:
        expected[conv_id].append((turn if turn is not None else -1, role or "", text or ""))
    for row in got:
        turns = sorted(expected.pop(row.conv_id))
        loss = "".join(text for _, role, text in turns if role == "assistant")
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in ("".join(f"{r}\n{t}\n" for _, r, t in turns), loss)]
        assert [row.n_turns, row.turns_sha256, row.loss_chars, row.loss_sha256] == [len(turns), digests[0], len(loss), digests[1]]
    assert not expected
    assert chat.conversation_digests(spark.createDataFrame([], schema)).collect() == []


def test_url_rules_and_terms(spark):
    rules = [url_filter.UrlRule("allow", "com"), url_filter.UrlRule("block", "a.com", "/en/")]
    urls = {
        "http://x.A.com/en/1?q": ("x.a.com", "/en/1", "a.com/en/", "block"),
        "http://ba.com/en/": ("ba.com", "/en/", "com/", "allow"),
        "http://best-casino.org": ("best-casino.org", "", None, "block"),
        "http://casinos.org/poker": ("casinos.org", "/poker", None, "allow"),
        "http://o.org/poker?x=slots": ("o.org", "/poker", None, "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert found == dict(enumerate(urls.values()))


def test_web_archive_round_trip(spark):
    long = "<p>é</p>" * 40
    rows = [(3, "http://a/ b", long), (1, None, long), (2, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", "z" * 3_000_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in warc.archive_pages(spark, pages, "2024-01-01T00:00:00Z").collect()}
    assert {k: r.refers_to for k, r in found.items()} == {1: None, 2: None, 3: 1, 4: None, 5: None, 6: None}
    for page_id, _, html in rows:
        data = (html or "").encode()
        assert (found[page_id].payload_bytes, found[page_id].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())


def test_repeated_pages_and_pages_without_an_id_revisit_one_response(spark):
    body, other = "<p>same</p>" * 20, "<p>nameless</p>" * 20
    rows = [(7, "u", body)] * 3 + [(7, "v", body), (None, "u", body), (9, "u", body), (None, "u", other), (None, "u", other)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    found = warc.archive_pages(spark, pages, "2024-01-01T00:00:00Z").collect()
    assert collections.Counter((r.page_id, r.record_type, r.refers_to) for r in found) == {
        (7, "response", None): 1, (7, "revisit", 7): 3, (None, "revisit", 7): 1, (9, "revisit", 7): 1, (None, "response", None): 2
    }
    assert {r.payload_digest for r in found} == {hashlib.sha256(t.encode()).hexdigest() for t in (body, other)}


def test_the_index_fits_its_own_archives_when_tasks_write_twice(spark, tmp_path):
    def pages(order):
        rows = [(k, f"u{k}", f"<p>{k}</p>" * (40 + k)) for k in range(60)]
        return spark.createDataFrame(sorted(rows, key=lambda r: order * r[0]), "page_id long, url string, html string").coalesce(1)

    folder = str(tmp_path / "archive")
    index = warc.write_bundles(pages(1), folder, "2024-01-01T00:00:00Z")
    # a late second attempt of the same tasks, its rows in another order, writes into the same folder
    late = warc.with_originals(pages(-1), f"{folder}/late").mapInArrow(warc.bundle_writer(folder, "2024-01-01T00:00:00Z"), warc.INDEX)
    assert late.count() == 60
    found = {r.page_id: r.payload_digest for r in warc.read_bundles(index).collect()}
    assert found == {k: hashlib.sha256((f"<p>{k}</p>" * (40 + k)).encode()).hexdigest() for k in range(60)}


def test_addresses_of_stores():
    with pytest.raises(ValueError, match="dbfs"):
        folders.open_store("dbfs://x/y")
    assert folders.SCHEMES["s3a"] == "s3"
    assert folders.open_store("file:///tmp/ab")[1] == folders.open_store("/tmp/ab")[1] == "/tmp/ab"


def test_url_verdicts_equal_a_plain_search(spark):
    rng = random.Random(11)
    terms, strict = [*url_filter.STRICT_TERMS, *url_filter.SOFT_TERMS], set(url_filter.STRICT_TERMS)
    parts = [*terms, *(t.upper() for t in terms), "news", "s", "shop", "1", "é", "-", "/", ".", "_", "?q="]
    urls = [None, "", *("http://h.org/" + "".join(rng.choice(parts) for _ in range(6)) for _ in range(2000))]
    rows = [(None if k == 3 else 9007199254740993 + k, url) for k, url in enumerate(urls)]
    found = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert set(found) == {r[0] for r in rows}
    for page_id, url in rows:
        alone = {t for t in terms if re.search(rf"(?<![^\W\d_]){t}(?![^\W\d_])", (url or "").lower())}
        assert found[page_id].verdict == ("block" if alone & strict or len(alone) > 1 else "allow"), url


def test_line_report_equals_counting_by_hand(spark):
    rng = random.Random(2)
    rows = [(k, rng.choice(["a", "a", "a", "b", None]), "\n".join(f"l{int(rng.paretovariate(0.4)) % 400}" for _ in range(6))) for k in range(300)]
    rows += [(300, "a", None), (301, None, "")]
    pages = {h: {t or "" for _, s, t in rows if s == h} for h in ("a", "b", None)}
    n_with = {h: collections.Counter(line for t in texts for line in set(t.split("\n"))) for h, texts in pages.items()}
    found = line_dedup.line_report(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    left = {
        k: "\n".join(x for x in (t or "").split("\n") if not x or n_with[h][x] < 2 or n_with[h][x] <= 0.1 * len(pages[h]))
        for k, h, t in rows
    }
    assert {r.doc_id: r.text for r in found.collect()} == left


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    items = spark.createDataFrame([], "item_id long, text string")
    results = (
        quality.document_quality(docs),
        line_dedup.line_report(docs),
        minhash.near_duplicates(docs),
        decontaminate.benchmark_matches(docs, items),
        substring_dedup.drop_repeated_strings(docs),
        warc.archive_pages(spark, spark.createDataFrame([], "page_id long, url string, html string"), "2024-01-01T00:00:00Z"),
        url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string")),
    )
    assert [r.count() for r in results] == [0] * 7


def test_checksums_guard_the_ids():
    from screenlens.llm.token_archive import pack, unpack

    ids = np.random.default_rng(1).zipf(1.3, 200_000).clip(0, 50_000).astype("<u4")
    data = bytearray(pack(ids, np.array([4, 9]), np.array([150_000, 50_000])))
    found, doc_ids, lengths = unpack(bytes(data))
    assert zlib.crc32(found.astype("<u4")) == zlib.crc32(ids) and doc_ids.tolist() == [4, 9] and lengths.sum() == len(ids)
    data[-5000] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        unpack(bytes(data))
