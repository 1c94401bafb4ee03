"""Corpus operators against brute force, exact round trips and held-out labels, on small made-up texts.

The word lists, toxic words and license lines are invented for these tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from turnstile.llm import bpe, embeddings, host_rules, language_model, licenses, mixing, quality, simhash, toxicity, url_filter
from turnstile.llm.components import connected_components
from turnstile.llm.staging import labelled_texts

SCHEMA = "doc_id bigint, text string, source string, ids string"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def some_texts() -> list[str | None]:
    rnd = random.Random(3)
    words = ["the", "of", "It's", "we'll", "Straße", "漢字", "123", "a", "b", "c", " ", "''s", "!?", "x" * 90]
    texts = [rnd.choice(["", " ", "\n"]).join(rnd.choices(words, k=rnd.randrange(1, 300))) for _ in range(60)]
    return [*texts, None, "", " \t\n", "one", "two words", " ".join(["very long text"] * 20_000), *texts[:5]]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: nulls in every column, empty and long texts, repeated rows and a column with a clashing name."""
    rows = [(i, t, [None, "a", "b"][i % 3], "x") for i, t in enumerate(some_texts())]
    return spark.createDataFrame([*rows, rows[3], (None, None, None, None)], SCHEMA).repartition(3).cache()


def words_of(text: str | None) -> list[str]:
    return [w.decode() for w in (text or "").encode().split()]


def test_tokens_equal_those_of_the_library_and_decode_exactly(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    rows = bpe.decode_documents(bpe.encode_documents(docs, path), path).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert np.frombuffer(r.tokens.ids, "<u4").tolist() == library.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()


def test_host_rules_count_like_plain_python(docs):
    for r in host_rules.judge_documents(docs).collect():
        words = words_of(r.row.text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in (r.row.text or "").split("\n") if words_of(x)]
        assert (r.rules.n_words, r.rules.word_chars, r.rules.n_dup_lines, r.rules.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert r.failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (r.failed and r.kept)


def test_bad_host_takes_its_documents_along(spark):
    good, bad = " ".join(f"w{i}" for i in range(60)), "too short"
    rows = [(i, good if i % 10 == 0 or i >= 200 else bad, "spam" if i < 200 else f"h{i % 5}", "") for i in range(1000)]
    kept = host_rules.judge_documents(spark.createDataFrame(rows, SCHEMA)).where("kept").select("row.source").distinct().collect()
    assert {r[0] for r in kept} == {f"h{i}" for i in range(5)}


def test_simhash_groups_equal_all_pairs(docs):
    keyed = docs.where("doc_id IS NOT NULL").distinct()
    rows = simhash.group_near_duplicates(keyed.select("doc_id", "text", simhash.fingerprint(F.col("text")).alias("fingerprint"))).collect()
    prints = {}
    for r in rows:
        words = words_of(r.text.encode().lower().decode() if r.text else None)
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[r.doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert r.fingerprint % 2**64 == prints[r.doc_id]
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    assert {r.doc_id: r.component for r in rows} == group
    assert sum(r.kept for r in rows) == len(set(group.values()))


def test_fingerprints_link_in_chains_and_crowds(spark):
    prints = [0b0, 0b11, 0b1111, 1 << 40 | 1 << 41 | 1 << 42, *(1 << 60 | 1 << i for i in range(20, 30))]
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(prints)], "doc_id bigint, fingerprint bigint")
    links = simhash.link_fingerprints(rows.select("fingerprint"), tile=3)
    got = {r.id: r.component for r in connected_components(links).collect()}
    # Bits 20 to 29 beside bit 60 differ by two from each other and from 0.
    assert {got.get(p, p) for p in prints} == {0, prints[3]}


def test_mixing_reaches_target_shares(spark):
    rows = [(i, "x" * 100, "big" if i % 10 else None, "") for i in range(20_000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    weights = spark.createDataFrame([(None, 1.0), ("big", 1.0), ("absent", 5.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    # Equal weights give equal shares; that of an absent source changes nothing.
    assert abs(counts[None] / counts["big"] - 1) < 0.08
    assert sorted(mixed.collect()) == sorted(mixing.mix_sources(docs, weights).collect())
    times = Counter(r["count"] for r in mixed.where("source IS NULL").groupBy("doc_id").count().collect())
    mean = counts[None] / 2000
    assert abs(times[5] / 2000 - np.exp(-mean) * mean**5 / 120) < 0.03
    assert mixed.columns == docs.columns


def test_mixing_spreads_a_repeated_key(spark):
    rows = [(i if i % 3 else 7, f"text {i}", "s", "") for i in range(6000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    weights = spark.createDataFrame([("s", 1.0)], "source string, weight double")
    draws = ([r.doc_id == 7 for r in mixing.mix_sources(docs, weights, seed).collect()] for seed in range(20))
    repeated = next(hits for hits in draws if any(hits))  # other seeds leave the key out
    assert sum(a != b for a, b in zip(repeated, repeated[1:])) > 500


def test_repeated_examples_count_once(spark):
    texts = spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (3, "c")] + [(4, "d")] * 50, "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, 0), (3, None), (4, 1), (4, 1)], "doc_id bigint, label int")
    rows = labelled_texts(texts, labels, "label", 10).collect()
    assert sorted((r.key, r.text, r.label) for r in rows) == [(1, "b", 1), (2, None, 0), (4, "d", 1)]


def test_language_model_base_is_exact_and_the_model_is_normalised(docs):
    model = language_model.fit(docs)
    counts, end = Counter(), object()
    for r in docs.collect():
        counts.update([*words_of(r.text.encode().lower().decode() if r.text else None), end])
    total = sum(counts.values())
    assert (model.tokens, model.types) == (total, len(counts))
    assert np.allclose((10 ** model.follows).sum(1), 1)
    scored = language_model.score_texts(docs.select("text", F.col("text").alias("kept_text")), model).collect()
    for r in scored:
        words = [*words_of(r.kept_text.encode().lower().decode() if r.kept_text else None), end]
        base = sum(log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert r.lm.base_score == pytest.approx(base) and r.lm.n_tokens == len(words) == r.lm.n_known
    assert sum(r.lm.score for r in scored) > sum(r.lm.base_score for r in scored)


def _labelled(spark):
    rnd = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(900):
        bad = i % 5 == 0
        text = " ".join(rnd.choices(words, k=60) + rnd.choices(["grumpf", "snarlo"], k=3) * bad)
        rows.append((i, text, int(bad)))
    return spark.createDataFrame([*rows, (901, None, None), (902, "", 0)], "doc_id bigint, text string, label int")


@pytest.mark.parametrize("kind", ["quality", "toxicity"])
def test_classifiers_separate_held_out_texts(spark, kind):
    rows = _labelled(spark)
    labels = rows.where("doc_id % 3 > 0").select("doc_id", "label")
    if kind == "quality":
        score = quality.quality_score(F.col("text"), quality.fit(rows.select("doc_id", "text"), labels, "label"))
    else:
        score = toxicity.toxicity(F.col("text"), toxicity.fit(rows.select("doc_id", "text"), labels, rows, label="label"))["score"]
    scored = rows.where("doc_id % 3 = 0 AND text != ''").select("label", score.alias("s")).collect()
    assert min(r.s for r in scored if r.label) > max(r.s for r in scored if not r.label)
    assert all(0 <= r.s <= 1 for r in rows.select(score.alias("s")).collect())


def test_nearest_examples_are_exact():
    rnd = np.random.default_rng(2)
    weights = np.where(rnd.random((40, 256)) < 0.1, rnd.random((40, 256)), 0).astype(np.float32)
    weights[20:, 50:] = 0  # half of the terms are rare
    at, example = np.nonzero(weights)
    index = toxicity.arrange(example, at, weights[at, example], 256, 40)
    assert 0 < index.matrices.shape[1] < 40
    held = np.stack([np.sort(rnd.choice(40, 5, replace=False)) for _ in range(50)])
    q = rnd.random((50, 5))
    best, cosines = toxicity.nearest(50, np.repeat(np.arange(50), 5), held.ravel(), q.ravel(), index, 256)
    for i in range(50):
        every = q[i] @ weights[held[i]]
        assert np.allclose(cosines[i][cosines[i] > 0], np.sort(every[every > 0])[::-1][:toxicity.NEIGHBOURS], atol=2e-6)
        assert np.allclose(every[best[i]], cosines[i])


def test_a_toxic_word_of_few_examples_is_found(spark):
    """Two labelled texts hold a made-up toxic word; a copy of one and a new text with the word resemble them."""
    rnd = random.Random(5)
    filler = lambda: " ".join(rnd.choices([f"w{i}" for i in range(200)], k=20))
    rows = [(i, filler() + " grumpf" * (i % 5 == 0), int(i % 5 == 0)) for i in range(200)]
    rows += [(200, "zarnok " + filler(), 1), (201, filler() + " zarnok", 1), (202, "brelliq vostam", 1)]
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    index = toxicity.fit(labelled, labelled, labelled, label="label")
    texts = spark.createDataFrame([(rows[200][1],), ("brelliq vostam",), (filler(),)], "text string")
    copy, rare, clean = (r.t for r in texts.select(toxicity.toxicity(F.col("text"), index).alias("t")).collect())
    assert copy.evidence[0] == 200 and rare.evidence[0] == 202
    assert min(copy.score, rare.score) >= toxicity.THRESHOLD > clean.score


def test_repeated_labels_leave_room_for_other_examples(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "EXAMPLES", 20)
    texts = spark.createDataFrame([(i, f"word{i} {'bad' if i % 2 else 'good'}") for i in range(40)], "doc_id bigint, text string")
    labels = texts.select("doc_id", (F.col("doc_id") % 2).alias("label"))
    often = labels.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(10)))).drop("n").union(
        spark.range(50).select(F.lit(None).cast("bigint"), F.col("id") % 2))
    index = toxicity.fit(texts, often, texts, label="label")
    assert sorted(index.keys) == list(range(40)) and set(index.votes) == {1.0}


def test_license_notices_with_changes_and_spans(spark):
    long = licenses.NOTICES["MIT"][2]
    changed = long.replace("free of charge", "gratis").replace("Software", "Program", 1).upper()
    texts = ["intro words\nReleased under the MIT License.\nmore", f"a b c {changed} d e f", "no notice, only a license", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select(
        "i", "text", licenses.license_notices(F.col("text")).alias("n")).orderBy("i").collect()
    first, = rows[0].n
    assert (first.license, first.coverage, texts[0][first.start:first.end]) == ("MIT", 1.0, "Released under the MIT License")
    second, = rows[1].n
    assert second.license == "MIT" and 0.8 < second.coverage < 1 and texts[1][second.start:second.end] == changed
    assert [r.n for r in rows[2:]] == [[], [], []]


def test_short_notices_are_found():
    texts = ["(c) Some Name. ALL RIGHTS RESERVED.", "all rights are reserved seats", "All rights"]
    found = licenses.find_notices(pa.array(texts), licenses.index_templates(licenses.NOTICES), licenses.MIN_COVERAGE)
    assert [[texts[i][n["start"]:n["end"]] for n in own] for i, own in enumerate(found)] == [["ALL RIGHTS RESERVED"], [], []]


@pytest.mark.parametrize("notice", ["Released under the MIT License", "All rights reserved"])
def test_each_of_adjacent_notices_is_found(notice):
    for copies in (2, 3, 7, 40):
        text = "before it\n" + f"{notice}.\n" * copies + "after it"
        own, = licenses.find_notices(pa.array([text]), licenses.index_templates(licenses.NOTICES), licenses.MIN_COVERAGE)
        assert [n["start"] for n in own] == [10 + i * (len(notice) + 2) for i in range(copies)]
        assert {text[n["start"]:n["end"]] for n in own} == {notice}


def test_similar_embeddings_equal_all_pairs(spark):
    rnd = np.random.default_rng(4)
    centres = rnd.normal(size=(12, 16))
    vectors = [(centres[i % 12] + rnd.normal(size=16) * 0.25).tolist() for i in range(300)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16, vectors[0], vectors[0], [x * 3 for x in vectors[1]]]
    vectors += odd
    got = {r.vec_id: r for r in embeddings.group_similar(
        spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<double>")).collect()}
    usable = [i for i in range(len(vectors)) if not 300 <= i < 305]
    unit = np.array([vectors[i] for i in usable])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    group = np.array(usable)
    for _ in usable:
        group = np.where(near, group[None, :], 10**9).min(1)
    for k, i in enumerate(usable):
        assert (got[i].n_links, got[i].component) == (near[k].sum() - 1, group[k])
    assert all((got[i].n_links, got[i].component, got[i].kept) == (0, i, True) for i in range(300, 305))


def test_captures_are_judged_by_the_list_of_their_day(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    events = spark.createDataFrame([("bad.com", day(2), True), ("bad.com", day(5), False), ("bad.com", day(8), True),
                                    ("ok.com/ads", day(1), True), (None, day(1), True)], "entry string, at timestamp, listed boolean")
    urls = [("http://www.BAD.com:80/x", 1), ("http://www.bad.com/x", 2), ("http://bad.com", 5), ("https://u@a.bad.com./?q", 9),
            ("http://ok.com/ads/1#f", 3), ("http://ok.com/adsense", 3), ("http://notbad.com", 3), (None, 3), ("", 3)]
    rows = spark.createDataFrame([(i, u, day(n)) for i, (u, n) in enumerate(urls)] + [(99, "http://bad.com", None)],
                                 "page_id bigint, url string, fetched_at timestamp")
    got = {r.page_id: r.blocked for r in url_filter.judge_captures(rows, events).collect()}
    assert [i for i, blocked in sorted(got.items()) if blocked] == [1, 3, 4] and len(got) == len(urls) + 1


def test_captures_without_a_key_keep_their_own_verdicts(spark):
    day = dt.datetime(2024, 1, 3)
    events = spark.createDataFrame([("bad.com", dt.datetime(2024, 1, 1), True)], "entry string, at timestamp, listed boolean")
    rows = spark.createDataFrame([(None, "http://bad.com/x", day), (None, "http://ok.com", day), (None, None, None), (1, "http://ok.com", day),
                                  (1, "http://a.bad.com", day)], "page_id bigint, url string, fetched_at timestamp")
    got = [(r.page_id, r.blocked) for r in url_filter.judge_captures(rows, events).collect()]
    assert sorted(got, key=str) == [(1, False), (1, True), (None, False), (None, False), (None, True)]


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    labels = none.select("doc_id", F.lit(1).alias("label"))
    assert bpe.encode_documents(none, path).count() == 0
    assert host_rules.judge_documents(none).count() == 0
    assert simhash.group_near_duplicates(none.select("doc_id", simhash.fingerprint(F.col("text")).alias("fingerprint"))).count() == 0
    assert mixing.mix_sources(none, mixing.tempered_weights(none)).count() == 0
    assert language_model.score_texts(none, language_model.fit(none)).count() == 0
    assert embeddings.group_similar(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0
    half = docs.select(quality.quality_score(F.col("text"), quality.fit(none, labels, "label")).alias("s")).distinct().collect()
    assert [r.s for r in half] == [0.5]
    assert docs.select(toxicity.toxicity(F.col("text"), toxicity.fit(none, labels, none, label="label")).alias("t")).count() == docs.count()
