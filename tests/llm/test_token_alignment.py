"""Links between two tokenizers against a walk along each text, token by token. The texts are made up."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tiktoken

from turnstile.llm import alignment, bpe

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = ["It's the thing.", "Straße 漢字 123", " two  spaces ", "a\n\tb", "▁ is lost", None, "", " ", "Ω≈ç√ \x00", "It's the thing.",
         "abcdefgh " * 3_000, "the the the of"]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0], (None, "the", None)], "doc_id bigint, text string, block string").repartition(3).cache()


def walk(text, first, model):
    """Links and groups of one text."""
    target = b" " + (text or "").encode()
    a, b = first.encode_ordinary(target.decode()), model.encode(text or "")
    sizes_a = [len(first.decode_single_token_bytes(i)) for i in a]
    pieces = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(model.id_to_piece, b))]
    if not text or b"".join(pieces) != target:
        return [], [], [], []
    owner_a, owner_b = np.repeat(np.arange(len(a)), sizes_a), np.repeat(np.arange(len(b)), [len(p) for p in pieces])
    links = sorted(set(zip(owner_a.tolist(), owner_b.tolist())))
    groups, low = [], (0, 0)
    for at in range(1, len(target) + 1):
        if at == len(target) or (owner_a[at] != owner_a[at - 1] and owner_b[at] != owner_b[at - 1]):
            high = (int(owner_a[at - 1]) + 1, int(owner_b[at - 1]) + 1)
            groups.append("|".join(",".join(map(str, ids[x:y])) for ids, x, y in zip((a, b), low, high)))
            low = high
    return a, b, [(a[i], b[j]) for i, j in links], groups


def test_links_groups_and_scores_equal_a_walk_along_each_text(texts, paths):
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=bpe.read_ranks(paths[0]), special_tokens={})
    model = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    found = {t: walk(t, library, model) for t in [*TEXTS, "the"]}
    rows = texts.collect()
    total = Counter(link for r in rows for link in found[r.text][2])
    best = {b: max(n for (_, other), n in total.items() if other == b) for _, b in total}
    expected = Counter()
    for r in rows:
        a, b, links, groups = found[r.text]
        expected[(r.doc_id, len(a), len(b), len(groups), len(links), sum(total[x] == best[x[1]] for x in links),
                  sum(total[x] for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")] += 1
    assert Counter(map(tuple, alignment.align_tokenizers(texts, *paths).collect())) == expected


def test_pairs_know_their_documents_and_links(texts, paths):
    model = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    the = model.piece_to_id("▁the")
    pairs = alignment.pair_totals(alignment.index_links(texts, *paths)).where(f"b = {the} AND best").collect()
    assert [(p.documents, p.links) for p in pairs] == [(5, 7)]


def test_no_documents_give_no_rows(texts, paths):
    assert alignment.align_tokenizers(texts.limit(0), *paths).collect() == []


def test_bitmaps_of_any_size_unpack_to_their_positions():
    sizes = np.array([3, 0, alignment.LISTED - 1, alignment.LISTED, 60_000, 1])
    rnd = np.random.default_rng(1)
    positions = [np.sort(rnd.choice(alignment.BLOCK, n, replace=False)) for n in sizes]
    packed = alignment.pack_bitmaps(np.concatenate(positions), sizes)
    for own, bitmap in zip(positions, packed.to_pylist()):
        assert np.array_equal(alignment.unpack_bitmap(bitmap), own)


def test_slices_fall_as_in_the_library_for_every_code_point():
    """After a letter, a number and a mark, each code point goes on with the slice or begins a new one."""
    codes = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for lead in "z1!":
        joined = {lead.encode() + bytes([b]): 256 + b for b in range(256)}
        library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks={bytes([b]): b for b in range(256)} | joined, special_tokens={})
        characters = [chr(c).encode() for c in codes]
        data = np.frombuffer(b"".join(lead.encode() + c for c in characters), np.uint8)
        bounds = np.append(0, np.cumsum([1 + len(c) for c in characters]))
        starts = bpe.slice_starts(data, bounds)
        own = np.isin(bounds[:-1] + 1, starts, invert=True)
        assert np.array_equal(own, [library.encode_ordinary(lead + chr(c))[0] > 255 for c in codes])
