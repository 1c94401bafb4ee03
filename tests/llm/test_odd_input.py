"""Corpus operators and pipeline stages on missing keys, clashing names, deep paths and repeated rows. All texts are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from turnstile.llm import embeddings, simhash, url_filter


def test_vectors_without_a_key_or_with_a_repeated_one(spark):
    rows = [(None, [1.0, 0.0]), (4, [1.0, 0.1]), (4, [0.0, 1.0]), (9, [0.1, 1.0]), (None, [-1.0, 0.0]), (7, [-1.0, -1.0]), (None, None)]
    got = embeddings.group_similar(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        (None, 1, 4, False), (4, 1, 4, True),                       # near each other
        (4, 1, 4, True), (9, 1, 4, False),                          # another vector under key 4, with its own link
        (None, 0, None, True), (7, 0, 7, True), (None, 0, None, True)], key=str)


def test_deep_paths_are_judged_by_short_entries(spark):
    day = dt.datetime(2024, 1, 3)
    events = spark.createDataFrame([("bad.com/a/b", day, True), ("worse.com", day, True)], "entry string, at timestamp, listed boolean")
    deep = "/".join(["a", "b"] * 20_000)
    rows = spark.createDataFrame([(1, f"http://bad.com/{deep}", day), (2, f"http://ok.com/{deep}", day), (3, f"http://x.worse.com/{deep}", day),
                                  (4, "http://bad.com/a", day)], "page_id bigint, url string, fetched_at timestamp")
    assert {r.page_id: r.entries for r in url_filter.judge_captures(rows, events).collect()} == {
        1: ["bad.com/a/b"], 2: [], 3: ["worse.com"], 4: []}


def test_near_duplicates_keep_columns_of_any_name(spark):
    rows = spark.createDataFrame([(1, 5, "a", 0.5), (2, 5, "b", None)], "doc_id bigint, fingerprint bigint, _at string, _first double")
    got = simhash.group_near_duplicates(rows)
    assert got.columns == [*rows.columns, "component", "kept"]
    assert sorted(map(tuple, got.collect())) == [(1, 5, "a", 0.5, 1, True), (2, 5, "b", None, 1, False)]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Folder of documents and labels, a fifth of them toxic, with columns whose names the stages use themselves."""
    rnd = random.Random(3)
    clean, vile = ([f"{kind}{i}" for i in range(n)] for kind, n in (("word", 3000), ("vile", 6)))
    texts = [" ".join(rnd.choices(clean, k=90) if i % 5 else rnd.choices(clean, k=60) + rnd.choices(vile, k=30)) for i in range(150)]
    rows = [(i, text, "en", f"site{i % 3}", i % 5 == 0) for i, text in enumerate(texts)]
    rows += [(200, texts[1], "en", "site1", False), rows[2], rows[2], (201, None, None, None, False), (202, "", "en", "site1", False),
             (None, " ".join(rnd.choices(clean, k=90)), "en", "site2", False), (203, " ".join(rnd.choices(clean, k=30_000)), "en", "site2", False)]
    root = str(tmp_path_factory.mktemp("corpus"))
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, toxic boolean")
    documents.select("doc_id", "text", "lang", "source", F.length("text").cast("bigint").alias("n_chars"), F.lit("k").alias("kept"),
                     F.lit(1).alias("score"), F.lit(2).alias("row"), "toxic").write.parquet(f"{root}/documents.parquet")
    documents.where("doc_id < 100").select("doc_id", F.col("toxic").cast("int").alias("toxic"), F.lit(1).alias("quality")).distinct().write.parquet(
        f"{root}/labels.parquet")
    return root


def test_pipeline_stages_keep_clean_documents_once(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    ids = lambda rows: sorted((r.doc_id for r in rows.select("doc_id").collect()), key=str)
    clean = ids(docs.where("NOT toxic"))

    left = corpus_pipeline.written(stages["toxicity"](spark, docs, corpus), "clean")
    assert left.columns == docs.columns and ids(left) == clean
    left = corpus_pipeline.written(stages["quality rules"](spark, left, corpus), "good")
    assert left.columns == docs.columns and ids(left) == [i for i in clean if i not in (201, 202)]  # those without words go
    left = corpus_pipeline.written(stages["near-duplicates"](spark, left, corpus), "single")
    assert left.columns == docs.columns and ids(left) == sorted({*clean} - {200, 201, 202}, key=str)
    mixed = corpus_pipeline.written(stages["source mixing"](spark, left, corpus), "mixed")
    assert mixed.columns == docs.columns and set(ids(mixed)) <= set(ids(left))
    tokens = stages["tokens"](spark, mixed, corpus)
    assert tokens.count() == mixed.count() and tokens.where("ids IS NULL").count() == 0
