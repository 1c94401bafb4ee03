"""Byte-level BPE: texts to token ids and back.

Texts are cut into the slices that merging may not cross without a regular
expression. Each code point gets a class; a class, with what follows it, is a
function from the state before a character to the state after it. Such
functions compose associatively and there are few of them, so a scan over
small composition tables finds the state at every character, and with it every
cut, for all texts of a piece at once. Each distinct slice is merged once, many
at a time, and kept in a bounded cache.

Ids are packed as little-endian unsigned 32-bit integers, as training shards
store them. Beside them stand the byte offsets of the tokens in the text, with
which decoding puts every token's bytes in place in one step.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.words import hash_spans, pieces

# Code points that count as white space between slices.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))
# Letters and numbers that Unicode 16 added, which Python's own character data may not know yet.
NEW_LETTERS = ("1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B 1138E 11390-113B5 "
               "113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D 16D40-16D6C 18CFF 1E5D0-1E5ED 1E5F0")
NEW_NUMBERS = "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA"
# English endings cut off after an apostrophe.
SHORT_ENDINGS = "stmd"
LONG_ENDINGS = ("re", "ve", "ll")

CACHED_SLICES = 400_000
NEVER = 1 << 40

# Character classes, and the extra ones that depend on the following characters.
LETTER, NUMBER, OTHER, SPACE, BLANK, APOSTROPHE = range(6)
SYMBOLS = LETTER, NUMBER, OTHER, SHORT_CUT, LONG_CUT, IN_GAP, LEADING_SPACE, LONE_SPACE = range(8)
# States after a character: what a following character may continue.
STATES = FRESH, IN_LETTERS, IN_NUMBER, IN_OTHER, IN_SPACES, BEFORE_WORD, ONE_LEFT, TWO_LEFT = range(8)


def _step(symbol: int, state: int) -> tuple[int, bool]:
    """State after a character, and whether the character begins a slice."""
    if state == TWO_LEFT:
        return ONE_LEFT, False
    if state == ONE_LEFT:
        return FRESH, False
    if symbol in (LETTER, NUMBER, OTHER):
        own = (IN_LETTERS, IN_NUMBER, IN_OTHER)[symbol]
        return own, state not in (own, BEFORE_WORD)
    if symbol in (SHORT_CUT, LONG_CUT):
        if state in (IN_OTHER, BEFORE_WORD):
            return IN_OTHER, False
        return (ONE_LEFT if symbol == SHORT_CUT else TWO_LEFT), True
    if symbol == IN_GAP:
        return IN_SPACES, state != IN_SPACES
    return (BEFORE_WORD if symbol == LEADING_SPACE else FRESH), True


@cache
def _tables() -> tuple[np.ndarray, ...]:
    """Class of each code point; function of each symbol; composition, effect and cuts as tables.

    Symbols from 8 on stand for the first character of a text: they act as
    from the fresh state, whatever came before.
    """
    classes = np.full(0x110000, OTHER, np.uint8)
    for code in range(0x110000):
        kind = unicodedata.category(chr(code))[0]
        if kind in "LN":
            classes[code] = LETTER if kind == "L" else NUMBER
    for added, kind in ((NEW_LETTERS, LETTER), (NEW_NUMBERS, NUMBER)):
        for span in added.split():
            low, _, high = span.partition("-")
            classes[int(low, 16):int(high or low, 16) + 1] = kind
    classes[[ord(c) for c in WHITE_SPACE]] = BLANK
    classes[ord(" ")], classes[ord("'")] = SPACE, APOSTROPHE
    functions = [tuple(_step(s, state)[0] for state in STATES) for s in SYMBOLS]
    functions += [(f[FRESH],) * len(STATES) for f in functions]
    of_symbol, known = functions, dict.fromkeys(functions)
    found = list(known)
    for f in found:  # grows while functions that are new come up
        for g in of_symbol:
            both = tuple(g[x] for x in f)
            if both not in known:
                known[both] = None
                found.append(both)
    number = {f: i for i, f in enumerate(found)}
    compose = np.array([[number[tuple(g[x] for x in f)] for g in found] for f in found], np.uint16)
    cuts = np.array([[_step(s, state)[1] for state in STATES] for s in SYMBOLS])
    return (classes, np.array([number[f] for f in of_symbol], np.uint16), compose.ravel(),
            np.array(found, np.uint8), np.concatenate([cuts, np.ones_like(cuts)]))


def _states(functions: np.ndarray, compose: np.ndarray, effect: np.ndarray) -> np.ndarray:
    """State after each position, from the fresh state before the first.

    Composes the functions within blocks, one position of all blocks at a
    time, finds the states between blocks the same way, and applies them.
    """
    n, width = len(functions), 64
    if n <= width:
        state, states = FRESH, np.empty(n, np.uint8)
        for i, f in enumerate(functions.tolist()):
            state = states[i] = effect[f, state]
        return states
    rows = -(-n // width)
    grid = np.zeros(rows * width, np.int32)
    grid[:n] = functions
    grid = np.ascontiguousarray(grid.reshape(rows, width).T)
    for k in range(1, width):
        grid[k] = compose[grid[k - 1] * len(effect) + grid[k]]
    before = np.append(np.uint8(FRESH), _states(grid[-1, :-1], compose, effect))
    return effect.ravel()[grid * len(STATES) + before].T.reshape(-1)[:n]


def slice_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Byte positions where the slices of a piece of UTF-8 texts begin."""
    if not len(data):
        return np.zeros(0, np.int64)
    classes, function_of, compose, effect, cuts = _tables()
    codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    kinds = classes[codes]
    firsts = np.searchsorted(at, bounds[:-1][bounds[:-1] < bounds[1:]])
    first = np.zeros(len(codes) + 3, bool)
    first[firsts] = first[len(codes):] = True
    spaces = (kinds == SPACE) | (kinds == BLANK)
    symbols = np.where(spaces, IN_GAP, kinds).astype(np.uint8)
    before_word = spaces & ~np.append(spaces[1:], True) & ~first[1:len(codes) + 1]
    symbols[before_word] = np.where(kinds[before_word] == SPACE, LEADING_SPACE, LONE_SPACE)
    quotes = np.flatnonzero(kinds == APOSTROPHE)
    symbols[quotes] = OTHER
    near = np.append(codes, [0, 0])
    one, two = np.where(first[quotes + 1], 0, near[quotes + 1]), np.where(first[quotes + 1] | first[quotes + 2], 0, near[quotes + 2])
    symbols[quotes[np.isin(one, [ord(c) for c in SHORT_ENDINGS])]] = SHORT_CUT
    for a, b in LONG_ENDINGS:
        symbols[quotes[(one == ord(a)) & (two == ord(b))]] = LONG_CUT
    symbols[firsts] += len(SYMBOLS)
    after = _states(function_of[symbols], compose, effect)
    return at[cuts[symbols, np.append(FRESH, after[:-1])]]


def _ranges(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of the elements of many ranges, end to end."""
    return np.repeat(begins - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())


class Vocabulary:
    """Ranked tokens, the pairs that join into them, and the ids of slices merged so far.

    Merged slices are found again by 64-bit hashes of their bytes.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)])
        joins = {ranks[t[:i]] << 32 | ranks[t[i:]]: r for t, r in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.pairs = np.array(sorted(joins), np.int64)
        self.joined = np.array([joins[p] for p in self.pairs.tolist()] + [NEVER])
        self.forget()

    def forget(self) -> None:
        self.known, self.at, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.merged = np.zeros(0, np.int32)

    def encode(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the slices that begin at ``starts``, end to end, and how many each slice has."""
        ends = np.append(starts[1:], len(data))
        hashes, example, slices = np.unique(hash_spans(data, starts, ends, fold_case=False)[0],
                                            return_index=True, return_inverse=True)
        if len(self.known) + len(hashes) > CACHED_SLICES:
            self.forget()
        new = np.ones(len(hashes), bool)
        if len(self.known):
            new = self.known[np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)] != hashes
        self._learn(hashes[new], data, starts[example[new]], ends[example[new]])
        at = np.searchsorted(self.known, hashes)[slices]
        return self.merged[_ranges(self.at[at], self.size[at])], self.size[at]

    def _learn(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Merge new slices, short ones all together, and keep their ids."""
        short = ends - starts <= 64
        sizes = (ends - starts)[short]
        ids, first = self.merge(data[_ranges(starts[short], sizes)], sizes)
        long = [self.merge_long(data[a:b].tobytes()) for a, b in zip(starts[~short], ends[~short])]
        size = np.concatenate([np.diff(first), np.array([len(x) for x in long], np.int64)])
        known = np.concatenate([self.known, hashes[short], hashes[~short]])
        order = np.argsort(known, kind="stable")
        at = np.concatenate([self.at, len(self.merged) + np.cumsum(size) - size])
        self.known, self.at, self.size = known[order], at[order], np.concatenate([self.size, size])[order]
        self.merged = np.concatenate([self.merged, ids, *long]).astype(np.int32)

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Token that each pair of neighbours joins into, or NEVER."""
        pair = left << 32 | right
        at = np.searchsorted(self.pairs, pair)
        at[self.pairs[np.minimum(at, len(self.pairs) - 1)] != pair] = len(self.pairs)
        return self.joined[at]

    def merge(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many short slices, end to end, and where those of each slice begin.

        In every round each slice joins its neighbours of lowest rank, the
        leftmost first, until no slice has any left to join.
        """
        ids, owner = self.of_byte[data], np.repeat(np.arange(len(sizes)), sizes)
        done_ids, done_owner = [], []
        cost = np.full(len(ids), NEVER)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        cost[inner] = self._join(ids[inner], ids[inner + 1])
        while len(ids):
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            length = np.diff(np.append(first, len(ids)))
            least = np.minimum.reduceat(cost, first)
            over = np.repeat(least == NEVER, length)
            hits = np.flatnonzero((cost == np.repeat(least, length)) & ~over)
            hits = hits[np.append(True, owner[hits[1:]] != owner[hits[:-1]])] if len(hits) else hits
            done_ids.append(ids[over])
            done_owner.append(owner[over])
            ids[hits] = cost[hits]
            keep = ~over
            keep[hits + 1] = False
            at = (np.cumsum(keep) - 1)[hits]
            ids, owner, cost = ids[keep], owner[keep], cost[keep]
            for left in (at[(at > 0) & (owner[at - 1] == owner[at])] - 1, at):
                last = (left + 1 >= len(ids)) | (owner[np.minimum(left + 1, len(ids) - 1)] != owner[left])
                cost[left[last]] = NEVER
                left = left[~last]
                cost[left] = self._join(ids[left], ids[left + 1])
        owner = np.concatenate([*done_owner, np.zeros(0, np.int64)])
        order = np.argsort(owner, kind="stable")
        return np.concatenate([*done_ids, np.zeros(0, np.int64)])[order], np.searchsorted(owner[order], np.arange(len(sizes) + 1))

    def merge_long(self, piece: bytes) -> list[int]:
        """Ids of one long slice, with a heap of the joins that are possible."""
        ranks, n = self.ranks, len(piece)
        if piece in ranks:
            return [ranks[piece]]
        end, before, alive = list(range(1, n + 1)), list(range(-1, n - 1)), [True] * n
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i:i + 2])) is not None]
        heapify(heap)
        while heap:
            _, i, stop = heappop(heap)
            j = end[i]
            if not alive[i] or j >= n or end[j] != stop:
                continue
            end[i], alive[j] = stop, False
            if stop < n:
                before[stop] = i
                if (r := ranks.get(piece[i:end[stop]])) is not None:
                    heappush(heap, (r, i, end[stop]))
            if (p := before[i]) >= 0 and (r := ranks.get(piece[p:stop])) is not None:
                heappush(heap, (r, p, stop))
        return [ranks[piece[i:end[i]]] for i in range(n) if alive[i]]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to ranks from a file with one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def load_vocabulary(path: str) -> Vocabulary:
    """Vocabulary of a file of ranks, read once by each worker."""
    return Vocabulary(read_ranks(path))


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.StructArray:
    """Packed ids and byte offsets of the tokens of each text."""
    found = [_packed(np.zeros(1, np.int64), *[np.zeros(0, np.int64)] * 2)]
    for data, bounds in pieces(texts, 1 << 20):
        starts = slice_starts(data, bounds)
        tokens, sizes = vocabulary.encode(data, starts)
        lengths = vocabulary.lengths[tokens]
        first = np.append(0, np.cumsum(sizes))[np.searchsorted(starts, bounds)]
        found.append(_packed(first, tokens, np.cumsum(lengths) - lengths - np.repeat(bounds[:-1], np.diff(first))))
    return pa.concat_arrays(found)


def _packed(first: np.ndarray, *columns: np.ndarray) -> pa.StructArray:
    """Numbers of each text, from ``first`` on, as binary values of 32-bit integers."""
    cut = pa.py_buffer((4 * first).astype(np.int32))
    return pa.StructArray.from_arrays(
        [pa.Array.from_buffers(pa.binary(), len(first) - 1, [None, cut, pa.py_buffer(c.astype("<u4"))]) for c in columns],
        ["ids", "offsets"])


def decode_ids(ids: bytes, offsets: bytes, vocabulary: Vocabulary) -> bytes:
    """Bytes of a run of tokens, each put at its offset from the first one."""
    tokens = np.frombuffer(ids, "<u4")
    if not len(tokens):
        return b""
    lengths, at = vocabulary.lengths[tokens], np.frombuffer(offsets, "<u4").astype(np.int64)
    source = np.repeat(vocabulary.begins[tokens] - (at - at[0]), lengths)
    return vocabulary.bytes[source + np.arange(len(source))].tobytes()


def encode_documents(documents: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Add ``tokens``: a struct of packed ``ids`` and byte ``offsets``, for every whole text.

    ``ranks_path`` is read by each worker and must exist on every machine. A
    null text is encoded as an empty one, which has no tokens. Every row stays,
    repeated ones too; an input column named ``tokens`` is replaced.
    """
    encode = F.arrow_udf(lambda texts: encode_texts(texts, load_vocabulary(ranks_path)), "ids binary, offsets binary")
    return documents.withColumn("tokens", encode(F.col(text).cast("string")))


def decode_documents(encoded: DataFrame, ranks_path: str, tokens: str = "tokens") -> DataFrame:
    """Add ``decoded``: the bytes that the tokens of each row stand for.

    Equal slices of ``ids`` and ``offsets`` decode to that part of the text.
    Null tokens decode to no bytes.
    """
    def decode(column: pa.Array) -> pa.Array:
        vocabulary = load_vocabulary(ranks_path)
        parts = [pa.array([], pa.binary())]
        for at in range(0, len(column), 128):  # few texts at a time are held as Python values
            ids, offsets = (c.slice(at, 128).to_pylist() for c in column.flatten())
            parts.append(pa.array([decode_ids(a or b"", b or b"", vocabulary) for a, b in zip(ids, offsets)], pa.binary()))
        return pa.concat_arrays(parts)

    return encoded.withColumn("decoded", F.arrow_udf(decode, "binary")(F.col(tokens)))


def encode_corpus(spark, root: str, ranks_path: str | None = None) -> DataFrame:
    """Token count of every document under ``root``, with digests of its packed ids and of the text decoded from them."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    decoded = decode_documents(encode_documents(documents, path).select("doc_id", "tokens"), path)
    return decoded.select(
        "doc_id", (F.octet_length("tokens.ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("tokens.ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
