"""Collocations against counting every phrase in plain Python. The texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from turnstile.llm import phrases

LOWER = {i: i + 32 for i in range(65, 91)}


def some_rows() -> list[tuple]:
    rnd = random.Random(5)
    words = ["new", "York", "é", "\x01x", "a", "a", "A", "of", "ß"]
    rows = [(rnd.choice(["en", "fr", None, "und", ""]), rnd.choice([" ", "\t", ", ", " \n"]).join(rnd.choices(words, k=rnd.randrange(40))), i) for i in range(150)]
    return [*rows, ("en", "in the long run. " * 40, 1), ("en", None, None), ("en", "", 0), (None, " .;,\n ", 0), ("fr", "loin " * 500, 9), rows[0]]


def brute_force(rows: list[tuple], least: int, best: int) -> set[tuple]:
    count, size = Counter(), Counter()
    for lang, text, _ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            size[lang] += len(words)
            count.update((lang, *words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    often = {p: n for p, n in count.items() if len(p) > 2 and n >= least}
    hidden = {(q[0], *q[i:j]) for q, n in often.items() for i in range(1, len(q)) for j in range(i + 2, len(q) + 1)
              if j - i < len(q) - 1 and 100 * n >= 80 * often[(q[0], *q[i:j])]}
    found = defaultdict(list)
    for (lang, *words), a in often.items():
        if (lang, *words) not in hidden:
            cuts = [(count[(lang, *words[:k])], count[(lang, *words[k:])]) for k in range(1, len(words))]
            score, k = min((2_000_000 * a // (left + right), k) for k, (left, right) in enumerate(cuts))
            found[lang].append((-score, -a, " ".join(words).encode(), *cuts[k]))
    return {(lang, i, p.decode(), -a, left, right, size[lang], -s)
            for lang, own in found.items() for i, (s, a, p, left, right) in enumerate(sorted(own)[:best], 1)}


@pytest.mark.parametrize("least,best,shard", [(30, 2_000, 2_000_000), (3, 20, 500)])
def test_collocations_equal_counting_every_phrase(spark, monkeypatch, least, best, shard):
    monkeypatch.setattr(phrases, "SHARD_WORDS", shard)
    monkeypatch.setattr(phrases, "INDEX_WORDS", shard // 3)
    rows = some_rows()
    texts = spark.createDataFrame(rows, "lang string, text string, n int").repartition(3)
    expected = brute_force(rows, least, best)
    assert {tuple(r) for r in phrases.collocations(texts, least=least, best=best).collect()} == expected and expected


def test_no_texts_give_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_extending_to_either_side_gives_the_same_phrases():
    words = np.random.default_rng(2).integers(0, 4, 400)
    words[0] = 0
    index = phrases.PhraseIndex(words)
    pairs = [index.extend(index.single(), left) for left in (True, False)]
    for left in (True, False):
        longer = [index.extend(p, left) for p in pairs]
        assert {(*w, n) for w, n in zip(longer[0].words.tolist(), longer[0].count) for w in [tuple(w)]} == {
            (*w, n) for w, n in zip(longer[1].words.tolist(), longer[1].count) for w in [tuple(w)]}
