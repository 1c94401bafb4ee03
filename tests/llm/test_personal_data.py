"""Personal data: plain forms against regular expressions, the tagger against new sentences and all paths.

All names, numbers and addresses are made up.
"""

from __future__ import annotations

import random
import re
import time
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from turnstile.llm import personal_data as pd

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def brute_force(text: str) -> list[tuple[int, int, int]]:
    valid = (
        lambda m: True, lambda m: all(int(p) <= 255 for p in m.split(".")),
        lambda m: 16 <= len(re.sub(r"\D", "", m)) <= 19 and luhn(re.sub(r"\D", "", m)),
        lambda m: 8 <= len(re.sub(r"\D", "", m)) <= 15)
    return [(kind, *m.span()) for kind, pattern in enumerate((EMAIL, IP, CARD, PHONE)) for m in re.finditer(pattern, text) if valid[kind](m[0])]


def test_plain_forms_equal_the_patterns():
    rnd = random.Random(4)
    parts = ["a@b.c", "@", ".", "_", "-", " ", "1", "255", "256", "0001", "4111 1111 1111 1111", "4111111111111111", "+1 (017) 555-0113", "+", "(", "é", "x"]
    for _ in range(20_000):
        text = "".join(rnd.choices(parts, k=rnd.randrange(12)))
        assert pd.plain_spans(text) == brute_force(text), text


@pytest.mark.parametrize("unit", ["1", "a", "@", "1.", "+1 ", "a@", " ", "1 ", "-"])
def test_long_texts_take_time_in_proportion(unit):
    start = time.process_time()
    pd.plain_spans(unit * 300_000)
    assert time.process_time() - start < 10


def test_best_tags_equal_trying_every_path():
    rnd = np.random.default_rng(3)
    follow = np.array([[0, 0, -9], [0, 0, 1], [0, 0, .5]])
    for _ in range(200):
        scores = rnd.normal(-1, 2, (7, 3)) * [0, 1, 1]
        scores[[0, -1], 1:] = pd.NEVER
        value = {p: sum(scores[i, t] for i, t in enumerate(p)) + sum(follow[a, b] for a, b in zip(p, p[1:])) for p in product(range(3), repeat=7)}
        found = tuple(pd.best_tags(scores, follow).tolist())
        assert np.isclose(value[found], max(value.values()))


def test_new_sentences_are_tagged_and_characters_counted(spark):
    rows = [
        ("Ünser Telefon: 0171 5550199", "phone:15:27"), ("Call 212-555-0155 today.", "phone:5:17"),
        ("Write to me@example.org or call 212-555-0155", "email:9:23,phone:32:44"),
        ("the card 4111.1111.1111.1111 please", "card:9:28"), ("order 55012 on 2024-07-09 at 12:30", ""),
        ("thany 5599213344 on the", ""), ("4111 1111 1111 1112", ""), (None, ""), ("", ""), (" ", ""), ("of of " * 9_000, "")]
    texts = spark.createDataFrame([*rows, rows[0]], "text string, spans string")
    for r in texts.select("*", pd.personal_data(F.col("text")).alias("found")).collect():
        assert r.found.spans == r.spans
        assert r.found.plain == ("email:9:23" if "me@" in (r.text or "") else "")
    assert texts.limit(0).select(pd.personal_data(F.col("text"))).collect() == []
