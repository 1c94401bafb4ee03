"""Alignment of two tokenizers over a corpus: which tokens of one cover the same bytes as which of the other.

Every text is encoded by a byte-level BPE (tokens A) and by a SentencePiece
model (tokens B). Two token occurrences are linked if their bytes overlap. For
each pair of ids an inverted index keeps the documents in which they are
linked, as compressed bitmaps over blocks of documents. How often they are
linked there is kept in binary, one bitmap for each binary digit (a plane): the
planes of a pair joined by OR hold its documents, and their sizes times their
digits' values sum up to its links. With the totals of all pairs known, the
bitmaps lead back to the documents and give them their scores.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm import bpe
from turnstile.llm.staging import written
from turnstile.llm.words import pieces

# Documents in a block at most, and links after which a block is closed with the text that reached them.
BLOCK = 1 << 16
BLOCK_LINKS = 4_000_000
# A bitmap of fewer documents lists their positions instead; both forms differ in length.
LISTED = BLOCK // 16

ID_BITS = 20
FACTS = ("n_a", "n_b", "n_groups", "n_links")


@cache
def _piece_model(path: str):
    """SentencePiece model with the bytes of its tokens."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    tokens = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        tokens.append(bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode())
    return model, tokens, np.array([len(t) for t in tokens])


@cache
def _decimals(kinds: int) -> list[bytes]:
    """Each id in decimal digits, followed by a comma, a bar or a semicolon."""
    return [b"%d%c" % (i, mark) for mark in b",|;" for i in range(kinds)]


def link_piece(data: np.ndarray, bounds: np.ndarray, ranks_path: str, model_path: str) -> tuple[np.ndarray, ...]:
    """Links of a piece of texts that each begin with a space: text, A id and B id of each; facts and groups of each text."""
    vocabulary = bpe.load_vocabulary(ranks_path)
    a, _ = vocabulary.encode(data, bpe.slice_starts(data, bounds))
    model, tokens, lengths = _piece_model(model_path)
    whole = [data[low:high].tobytes() for low, high in zip(bounds, bounds[1:])]
    encoded = model.encode([t[1:].decode() for t in whole], num_threads=1)
    usable = np.array([len(t) > 1 and b"".join(map(tokens.__getitem__, ids)) == t for t, ids in zip(whole, encoded)], bool)
    encoded = [ids if use else [] for ids, use in zip(encoded, usable)]
    size = np.array([len(ids) for ids in encoded])
    b = np.fromiter(chain.from_iterable(encoded), np.int64, size.sum())

    # Last byte of each token. Texts left out take up bytes before the later ones.
    a_last = np.cumsum(vocabulary.lengths[a]) - 1
    b_last = np.cumsum(lengths[b]) - 1 + np.repeat(np.cumsum(np.where(usable, 0, np.diff(bounds))), size)
    keep = np.repeat(usable, np.diff(np.searchsorted(a_last, bounds)))
    a, a_last = a[keep], a_last[keep]
    a_ends, b_ends = np.zeros((2, len(data) + 1), bool)
    a_ends[a_last + 1] = b_ends[b_last + 1] = True
    a_count, b_count = np.cumsum(a_ends), np.cumsum(b_ends)

    # Between two neighbouring token ends lies one token of each kind: a link.
    ends, shared = np.flatnonzero(a_ends | b_ends), np.flatnonzero(a_ends & b_ends)
    link_a, link_b = a[(a_count - a_ends)[ends]], b[(b_count - b_ends)[ends]]
    facts = np.stack([np.diff(np.searchsorted(at, bounds, "right")) for at in (a_last + 1, b_last + 1, shared, ends)], 1)

    # Tokens in the order of their groups, A before B, as positions in the table of decimals.
    both = np.cumsum(a_ends & b_ends)
    a_closes, b_closes = b_ends[a_last + 1], a_ends[b_last + 1]
    kinds = 1 << max(len(vocabulary.lengths) - 1, len(tokens) - 1).bit_length()
    line = np.empty(len(a) + len(b), np.int64)
    line[np.arange(len(a)) + np.append(0, b_count[shared])[both[a_last + 1] - a_closes]] = a + kinds * a_closes
    line[np.arange(len(b)) + a_count[shared][both[b_last + 1] - b_closes]] = b + 2 * kinds * b_closes
    stops, decimals = np.append(0, np.cumsum(facts[:, 0] + facts[:, 1])), _decimals(kinds)
    groups = [hashlib.sha256(b"".join(map(decimals.__getitem__, line[low:high].tolist()))[:-1]).hexdigest() if high > low else ""
              for low, high in zip(stops, stops[1:])]
    return np.repeat(np.arange(len(size)), facts[:, 3]), link_a, link_b, facts, groups


def pack_bitmaps(positions: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Compressed bitmaps of sorted document positions, given end to end with the size of each bitmap."""
    positions = positions.astype("<u2")
    cut = np.append(0, np.cumsum(sizes))
    parts, at = [], 0
    for full in np.flatnonzero(sizes >= LISTED):
        bits = np.zeros(BLOCK, np.uint8)
        bits[positions[cut[full]:cut[full + 1]]] = 1
        parts += [(at, full, None), (full, full + 1, np.packbits(bits, bitorder="little"))]
        at = full + 1
    arrays = []
    for low, high, bits in [*parts, (at, len(sizes), None)]:
        values = positions[cut[low]:cut[high]] if bits is None else bits
        bounds = 2 * (cut[low:high + 1] - cut[low]) if bits is None else np.array([0, len(bits)])
        arrays.append(pa.Array.from_buffers(pa.binary(), high - low, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(values.tobytes())]))
    return pa.concat_arrays(arrays)


def unpack_bitmap(bitmap: bytes) -> np.ndarray:
    """Positions of the documents in a compressed bitmap."""
    if len(bitmap) < 2 * LISTED:
        return np.frombuffer(bitmap, "<u2")
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little"))


def planes(keys: list[np.ndarray]) -> Iterator[dict]:
    """Columns of the inverted index for one block, plane by plane, from its links as packed B id, A id and position."""
    key, times = np.unique(np.concatenate(keys), return_counts=True)
    pair, position = key >> 16, key & 0xFFFF
    for plane in range(int(times.max(initial=0)).bit_length()):
        held = (times >> plane & 1).astype(bool)
        pairs, first, size = np.unique(pair[held], return_index=True, return_counts=True)
        if len(pairs):
            new = (times[held] & ((1 << plane) - 1)) == 0  # documents that no lower plane holds
            yield {"b": pairs >> ID_BITS, "a": pairs & ((1 << ID_BITS) - 1),
                   "plane": np.full(len(pairs), plane), "documents": np.add.reduceat(new.astype(np.int64), first),
                   "links": size << plane, "bitmap": pack_bitmaps(position[held], size)}


def index_links(documents: DataFrame, ranks_path: str, model_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Inverted index of linked id pairs, and the facts of each document, as two kinds of rows of one written table.

    Rows with a ``plane`` belong to the index, the others are documents. Each
    row names its block, and a document its position there.
    """
    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    numbers = ["block", "b", "a", "plane", "documents", "links", "position", *FACTS]
    schema = (f"key {rows.schema['key'].dataType.simpleString()}, " + ", ".join(f"{n} bigint" for n in numbers)
              + ", bitmap binary, groups_sha256 string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, used, links, held = TaskContext.get().partitionId() << 32, 0, 0, []
        for batch in batches:
            keys, row = batch.column(0), 0
            types = {"key": keys.type, **dict.fromkeys(numbers, pa.int64()), "bitmap": pa.binary(), "groups_sha256": pa.string()}

            def filled(block: int, n: int, **columns) -> pa.RecordBatch:
                columns["block"] = np.full(n, block)
                return pa.RecordBatch.from_arrays(
                    [pa.array(columns[c], t) if c in columns else pa.nulls(n, t) for c, t in types.items()], list(types))

            for data, bounds in pieces(pc.binary_join_element_wise(" ", batch.column(1), ""), 1 << 20):
                of, a, b, facts, groups = link_piece(data, bounds, ranks_path, model_path)
                low, texts = 0, len(bounds) - 1
                while low < texts:
                    high = min(texts, low + BLOCK - used)
                    first, last = np.searchsorted(of, [low, high])
                    held.append((b[first:last] << ID_BITS | a[first:last]) << 16 | (of[first:last] - low + used))
                    yield filled(block, high - low, key=keys.slice(row + low, high - low), position=np.arange(used, used + high - low),
                                 groups_sha256=groups[low:high], **{name: facts[low:high, i] for i, name in enumerate(FACTS)})
                    used, links, low = used + high - low, links + last - first, high
                    if used == BLOCK or links >= BLOCK_LINKS:
                        yield from (filled(block, len(plane["b"]), **plane) for plane in planes(held))
                        block, used, links, held = block + 1, 0, 0, []
                row += texts
        if held:
            yield from (filled(block, len(plane["b"]), **plane) for plane in planes(held))

    return written(rows.mapInArrow(run, schema), "token-links")


def pair_totals(index: DataFrame) -> DataFrame:
    """For each linked pair of ids (``b``, ``a``), its ``documents`` and ``links``, and whether no other A id is linked to B more often (``best``)."""
    totals = index.where("plane IS NOT NULL").groupBy("b", "a").agg(F.sum("documents").alias("documents"), F.sum("links").alias("links"))
    # A window holds one row for each id of vocabulary A at most.
    return totals.withColumn("best", F.col("links") == F.max("links").over(Window.partitionBy("b")))


def align_tokenizers(documents: DataFrame, ranks_path: str, model_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens, groups and links of each document, and how common its links are in all documents.

    ``n_groups`` counts the stretches between byte positions where tokens of both kinds end,
    ``n_best`` the links that join a B id with the A id it is linked to most often (ties count),
    ``count_sum`` sums the corpus-wide links of each link's pair. ``groups_sha256`` digests the ids of all groups.

    One row for each input row, repeated and null keys too. Null and empty texts, and texts that
    the model does not give back byte by byte, have no tokens: zeros and an empty digest.
    Both files are read by each worker and must exist on every machine.
    """
    index = index_links(documents, ranks_path, model_path, key, text)
    total = pair_totals(index).select("b", "a", F.col("links").alias("total"), "best")
    scored = index.where("plane IS NOT NULL").select("block", "b", "a", "plane", "bitmap").join(total, ["b", "a"]).select(
        "block", "plane", "bitmap", "total", "best")
    facts = index.where("plane IS NULL").select(F.col("block").alias("of"), "position", "key", *FACTS, "groups_sha256")

    def score(documents: pa.Table, postings: pa.Table) -> pa.Table:
        sums, best = np.zeros((2, BLOCK), np.int64)
        for batch in postings.to_batches(10_000):
            found = [unpack_bitmap(b) for b in batch["bitmap"].to_pylist()]
            if found:
                plane, total, top = (np.repeat(batch[c].to_numpy(zero_copy_only=False), [len(f) for f in found]) for c in ("plane", "total", "best"))
                at, links = np.concatenate(found), 1 << plane
                np.add.at(sums, at, total * links)
                np.add.at(best, at, links * top)
        at = documents["position"].to_numpy()
        return documents.drop_columns(["of", "position"]).append_column("n_best", pa.array(best[at])).append_column("count_sum", pa.array(sums[at]))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in facts.schema if f.name not in ("of", "position"))
    return facts.groupBy("of").cogroup(scored.groupBy("block")).applyInArrow(score, schema + ", n_best bigint, count_sum bigint").select(
        F.col("key").alias(key), *FACTS, "n_best", "count_sum", "groups_sha256")


def align_corpus(spark, root: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of a byte-level BPE with a SentencePiece model over every document under ``root``.

    ``tokenizers`` is the folder with both files; the environment variable ``TOKENIZER_DIR`` names it by default.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return align_tokenizers(documents, os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"))
