"""Personal data in texts: e-mail addresses, IP addresses, payment cards and phone numbers.

Plain forms are found by patterns and checksums. Forms that only their
surroundings give away, such as a phone number without a country code, are
found by a linear-chain conditional random field over word shapes, trained from
a small table of marked sentences. Its best tags are computed for many texts at once.
Most words cannot be part of any span on the best path, however their neighbours are
tagged; this is decided first, so that only the short chains that remain are decoded.
"""

from __future__ import annotations

import hashlib
import re
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.personal_data_examples import EXAMPLES
from turnstile.llm.words import find_words, hash_spans, pieces

KINDS = "email", "ip", "card", "phone"

# ---- plain forms

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Digits before the first one cannot begin a match, which keeps long runs of digits linear.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"(?<![0-9])[0-9](?>[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DOUBLED = 0, 2, 4, 6, 8, 1, 3, 5, 7, 9


def _emails(text: str) -> list[tuple[int, int]]:
    found, low = [], 0
    at = text.find("@")
    while at >= 0:
        before = text[low:at]
        start = len(before.rstrip(_LOCAL_PART)) + low
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, domain.end()))
        low = domain.end() if domain else at + 1
        at = text.find("@", low)
    return found


def _is_ip(text: str) -> bool:
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in text.split(".")))


def _is_card(text: str, least: int = 12) -> bool:
    digits = [int(c) for c in text if c in "0123456789"] if len(text) < 40 else []
    return least <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(_DOUBLED[d] for d in digits[-2::-2])) % 10 == 0


def _is_long_card(text: str) -> bool:
    return _is_card(text, 16)


def _is_phone(text: str, least: int = 8) -> bool:
    return least <= sum(map(text.count, "0123456789")) <= 15


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of each plain form, by kind and start."""
    found = [(0, *span) for span in _emails(text)]
    for kind, (pattern, valid) in enumerate(((_IP, _is_ip), (_CARD, _is_long_card), (_PHONE, _is_phone)), 1):
        found += [(kind, *m.span()) for m in pattern.finditer(text) if valid(m[0])]
    return found


# What a span of the tagger must hold to count, by kind.
_MOST_CHARACTERS = 80
_TAGGED = (
    re.compile(r"\S+ ?(?:\bat\b|[(\[]at[)\]]|@) ?\S+(?:\.| dot )\S+", re.I).fullmatch,
    re.compile(r"[0-9a-f]{1,4}(?:::?[0-9a-f]{1,4}){3,7}", re.I).fullmatch,
    _is_card,
    lambda text: _is_phone(text, 7) and not re.search(r"[^0-9 ().+/-]", text),
)

# ---- tagger

# Tags: 0 for no personal data; 1 + 2 * kind for the first word of a span, the next one for its other words.
TAGS = 1 + 2 * len(KINDS)
NEVER = -1e6
STEPS, RATE, PENALTY = 200, 0.1, 0.02
GAP = 5  # words that are nothing, between texts

_LETTERS, _DIGITS, _MARKS = 1, 2, 3
_WORD_KINDS = np.full(256, _LETTERS, np.uint8)
_WORD_KINDS[33:127] = [_DIGITS if chr(b).isdigit() else _LETTERS if chr(b).isalpha() else _MARKS for b in range(33, 127)]
_WORD_KINDS[list(b" \t\n\x0b\f\r")] = 0
_SHAPES = 400


class Tagger(NamedTuple):
    """Weights of features and of neighbouring tags, and the words that are features themselves."""

    known: np.ndarray        # sorted hashes
    weights: np.ndarray      # features x tags
    follow: np.ndarray       # tag x next tag


def _allowed() -> np.ndarray:
    """Penalty for each tag after another: a span's later words follow its first."""
    follow = np.zeros((TAGS, TAGS))
    for inner in range(2, TAGS, 2):
        follow[:, inner] = NEVER
        follow[inner - 1:inner + 1, inner] = 0
    return follow


def _features(data: np.ndarray, bounds: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, ...]:
    """Feature ids of each word, the words' places in the chain of all texts, and their byte spans.

    Features are the shapes of a word and its two neighbours on either side, the word itself, the
    next one, and the four before it in any order.
    """
    found = find_words(data, bounds, _WORD_KINDS)
    starts, ends = found.starts, found.ends
    first = data[starts]
    kind, length = _WORD_KINDS[first], np.minimum(ends - starts, 20)
    shape = np.where(kind == _DIGITS, length, np.where(kind == _MARKS, 32 + first.astype(np.int64), 21 + np.minimum(length, 5)))
    glued = np.append(False, starts[1:] == ends[:-1]) if len(starts) else np.zeros(0, bool)
    place = np.arange(len(starts)) + GAP * (1 + np.repeat(np.arange(len(bounds) - 1), np.diff(found.first)))
    size = len(starts) + GAP * len(bounds)
    shapes, words = np.zeros((2, size), np.int32)
    shapes[place] = shape + 200 * glued
    hashes = hash_spans(data, starts, ends)[0]
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    words[place] = np.where(known[at] == hashes, at + 1, 0)
    base, n = 5 * _SHAPES, len(known) + 1
    columns = [shapes[place + shift] + (shift + 2) * _SHAPES for shift in range(-2, 3)]
    columns += [base + words[place], base + n + words[place + 1], *(base + 2 * n + words[place - back] for back in range(1, 5))]
    return np.stack(columns), place, size, starts, ends


def _scores(features: np.ndarray, place: np.ndarray, size: int, weights: np.ndarray) -> np.ndarray:
    """Score of each tag for each place in the chain of all texts."""
    total = weights[features[0]]
    for column in features[1:]:
        total += weights[column]
    return _in_chain(total, place, size)


def _in_chain(scores: np.ndarray, place: np.ndarray, size: int) -> np.ndarray:
    """Put the words' scores in their places; the gaps between texts have tag 0."""
    chain = np.full((size, TAGS), NEVER, scores.dtype)
    chain[:, 0] = 0
    chain[place] = scores
    return chain


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(values - top).sum(axis))


def read_examples(marked: str) -> tuple[list[str], list[list[tuple[int, int, int]]]]:
    """Texts, and the kind, start and end of their spans in bytes, from lines with ``{kind:...}`` marks."""
    texts, spans = [], []
    for line in marked.strip().splitlines():
        text, own = "", []
        for part in re.split(r"(\{(?:%s):[^}]*\})" % "|".join(KINDS), line):
            kind, _, inner = part[1:-1].partition(":")
            if part.startswith("{") and kind in KINDS:
                start = len(text.encode())
                text += inner
                own.append((KINDS.index(kind), start, len(text.encode())))
            else:
                text += part
        texts.append(text)
        spans.append(own)
    return texts, spans


def train(marked: str = EXAMPLES) -> Tagger:
    """Fit the tagger to marked sentences, by the gradient of their tags' likelihood."""
    texts, spans = read_examples(marked)
    encoded = [t.encode() for t in texts]
    data = np.frombuffer(b"".join(encoded), np.uint8)
    bounds = np.append(0, np.cumsum([len(t) for t in encoded]))
    found = find_words(data, bounds, _WORD_KINDS)
    letters = _WORD_KINDS[data[found.starts]] == _LETTERS
    known = np.unique(hash_spans(data, found.starts[letters], found.ends[letters])[0])
    features, place, size, starts, _ = _features(data, bounds, known)
    tags = np.zeros(size, np.int64)
    for at, own in zip(bounds, spans):
        for kind, low, high in own:
            a, b = np.searchsorted(starts, [at + low, at + high])
            tags[place[a:b]] = 2 + 2 * kind
            tags[place[a]] = 1 + 2 * kind

    # One row for each text, all equally long: what is past its end has tag 0 like the gaps.
    width = int(np.diff(found.first).max()) + 2
    rows = np.minimum((found.first[:-1] + GAP * np.arange(1, len(bounds)) - 1)[:, None] + np.arange(width), size - 1)
    inside = np.arange(width) <= np.diff(found.first)[:, None]
    rows = np.where(inside, rows, 0)
    gold = tags[rows]
    used, column = np.unique(features, return_inverse=True)
    held = np.zeros((len(place), len(used)))
    np.add.at(held, (np.arange(len(place)), column.reshape(features.shape)), 1)
    weights, follow, allowed = np.zeros((len(used), TAGS)), np.zeros((TAGS, TAGS)), _allowed()
    moments = [np.zeros_like(m) for m in (weights, weights, follow, follow)]
    pairs = np.zeros((TAGS, TAGS))
    np.add.at(pairs, (gold[:, :-1], gold[:, 1:]), 1)
    for step in range(1, STEPS + 1):
        scores = _in_chain(held @ weights, place, size)[rows]
        change = follow + allowed
        ahead, back = scores.copy(), np.zeros_like(scores)
        for t in range(1, width):
            ahead[:, t] += _log_sum(ahead[:, t - 1, :, None] + change, 1)
        for t in range(width - 2, -1, -1):
            back[:, t] = _log_sum(change + (scores[:, t + 1] + back[:, t + 1])[:, None, :], 2)
        whole = _log_sum(ahead[:, -1], 1)[:, None, None]
        error = np.zeros((size, TAGS))
        error[rows[inside]] = (np.eye(TAGS)[gold] - np.exp(ahead + back - whole))[inside]
        joint = ahead[:, :-1, :, None] + change + (scores + back)[:, 1:, None, :] - whole[..., None]
        slopes = held.T @ error[place] - PENALTY * weights, pairs - np.exp(joint).sum((0, 1)) - PENALTY * follow
        for values, slope, mean, square in zip((weights, follow), slopes, moments[::2], moments[1::2]):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope * slope - square)
            values += RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    every = np.zeros((5 * _SHAPES + 3 * (len(known) + 1), TAGS), np.float32)
    every[used] = weights
    return Tagger(known, every, (follow + allowed).astype(np.float32))


def best_tags(scores: np.ndarray, follow: np.ndarray) -> np.ndarray:
    """Tags of the best path through a chain whose first and last place have tag 0.

    A span through a place gains at most the sum of what its places can gain. Where no such sum
    is positive the tag is 0; the chains between such places are decoded together.
    """
    gain = max(0.0, float((follow - follow[0, 0]).max()))
    most = np.cumsum((scores[:, 1:].max(1) - scores[:, 0]).astype(np.float64).clip(-1e3) + gain)
    lowest = np.append(0.0, np.minimum.accumulate(most)[:-1])
    highest = np.maximum.accumulate(most[::-1])[::-1]
    open_ = np.concatenate([[False], highest - lowest + gain > 0, [False]])
    edges = np.flatnonzero(open_[1:] != open_[:-1])
    first, length = edges[::2], edges[1::2] - edges[::2]
    tags = np.zeros(len(scores), np.int64)
    order = np.argsort(-length, kind="stable")
    first, length = first[order], length[order]
    if not len(first):
        return tags
    # Longest chains first, so that those still running are always a prefix.
    running = np.searchsorted(-length, -np.arange(length[0]), "left")
    best, came = scores[first] + follow[0], []
    for t in range(1, length[0]):
        n = running[t]
        paths = best[:n, :, None] + follow
        came.append(paths.argmax(1).astype(np.uint8))
        best[:n] = np.take_along_axis(paths, came[-1][:, None, :].astype(np.int64), 1)[:, 0] + scores[first[:n] + t]
    tag = (best + follow[:, 0]).argmax(1)
    for t in range(length[0] - 1, -1, -1):
        n = running[t]
        tags[first[:n] + t] = tag[:n]
        if t:
            tag[:n] = came[t - 1][np.arange(n), tag[:n]]
    return tags


def tagged_spans(data: np.ndarray, bounds: np.ndarray, tagger: Tagger) -> tuple[np.ndarray, ...]:
    """Text, kind, and first and last byte position of each span that the tagger finds in a piece."""
    features, place, size, starts, ends = _features(data, bounds, tagger.known)
    tags = best_tags(_scores(features, place, size, tagger.weights), tagger.follow)[place]
    begins = np.flatnonzero(tags % 2 == 1)
    # A span goes on as long as tags of inner words follow.
    outer = np.append(np.flatnonzero((tags == 0) | (tags % 2 == 1)), len(tags))
    last = outer[np.searchsorted(outer, begins, "right")] - 1
    return np.searchsorted(bounds, starts[begins], "right") - 1, tags[begins] // 2, starts[begins], ends[last]


# ---- texts

@cache
def _default_tagger() -> Tagger:
    return train()


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def find_in_texts(texts: pa.Array, tagger: Tagger) -> pa.StructArray:
    """For each text, how many plain forms of each kind it has, their list, and the list of all spans."""
    rows = []
    for data, bounds in pieces(texts, 1 << 20):
        characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
        wanted = np.append(0, np.cumsum((_WORD_KINDS[data] == _DIGITS) | (data == ord("@"))))[bounds]
        added = {}
        for text, kind, low, high in zip(*(c.tolist() for c in tagged_spans(data, bounds, tagger))):
            found = data[low:high].tobytes().decode() if high - low <= 4 * _MOST_CHARACTERS else ""
            if 0 < len(found) <= _MOST_CHARACTERS and _TAGGED[kind](found):
                at = int(characters[low] - characters[bounds[text]])
                added.setdefault(text, []).append((kind, at, at + len(found)))
        for i, (low, high) in enumerate(zip(bounds, bounds[1:])):
            plain = plain_spans(data[low:high].tobytes().decode()) if wanted[i + 1] > wanted[i] else []
            new = [s for s in added.get(i, ()) if all(s[2] <= p[1] or s[1] >= p[2] for p in plain)]
            rows.append((*(sum(p[0] == k for p in plain) for k in range(len(KINDS))), _joined(plain), _joined(sorted(plain + new))))
    columns = list(zip(*rows)) or [()] * (len(KINDS) + 2)
    types = [pa.int64()] * len(KINDS) + [pa.string()] * 2
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [*KINDS, "plain", "spans"])


def personal_data(text: Column, tagger: Tagger | None = None) -> Column:
    """Struct of the number of plain forms by kind, ``plain`` and ``spans``, for each whole text.

    Both lists hold ``kind:start:end`` in characters, by kind and start, joined by commas. ``spans``
    adds to the plain forms what the tagger finds beside them. A null text is an empty one, which has none.
    """
    tagger = tagger or _default_tagger()
    schema = ", ".join(f"{k} bigint" for k in KINDS) + ", plain string, spans string"
    return F.arrow_udf(lambda texts: find_in_texts(texts, tagger), schema)(text.cast("string"))


def scan_corpus(spark, root: str) -> DataFrame:
    """Personal data in every document under ``root``: plain forms by kind with a digest of their list, and all spans."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return documents.select("doc_id", personal_data(F.col("text")).alias("p")).select(
        "doc_id", *(F.col(f"p.{k}").alias(f"n_{k}") for k in KINDS), F.sha2(F.encode("p.plain", "UTF-8"), 256).alias("base_sha256"), "p.spans")
