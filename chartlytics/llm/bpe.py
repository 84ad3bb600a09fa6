"""Byte-level BPE encoding and decoding with padded matrices of pieces."""

from __future__ import annotations

import base64
import functools
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlytics.llm.pieces import PieceCodes, spread
from chartlytics.llm.texts import read_table, slices

#: Cuts a text into the pieces that are merged separately.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer pieces are merged one by one with a heap, as a matrix row would cost its length squared.
LONGEST_ROW = 256
NONE = np.int32(2**31 - 1)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Ranks:
    """A table of merge ranks: which token two neighbours make, and the bytes of each token."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {
            ranks[token[:cut]] << 32 | ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self.pairs = pairs
        self.fill(np.fromiter(pairs, np.uint64, len(pairs)), np.fromiter(pairs.values(), np.int32, len(pairs)))
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def fill(self, keys: np.ndarray, ranks: np.ndarray) -> None:
        """Put the pairs into a hash table of four times their number, each in the next free slot."""
        bits = int(len(keys) * 4).bit_length()
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, 2**64 - 1, np.uint64)
        self.ranks = np.full(1 << bits, NONE, np.int32)
        slots = (keys * MULTIPLIER >> self.shift).astype(np.int64)
        self.steps = 0
        while len(keys):
            free = self.keys[slots] == 2**64 - 1
            first = np.zeros(len(keys), bool)
            first[np.unique(slots, return_index=True)[1]] = True
            put = free & first
            self.keys[slots[put]], self.ranks[slots[put]] = keys[put], ranks[put]
            keys, ranks, slots = keys[~put], ranks[~put], (slots[~put] + 1) & self.mask
            self.steps += 1

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the token that each pair makes, or ``NONE``."""
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        slots = (keys * MULTIPLIER >> self.shift).astype(np.int64)
        found = np.where(self.keys[slots] == keys, self.ranks[slots], NONE)
        open_ = np.flatnonzero((found == NONE) & (self.keys[slots] != 2**64 - 1))
        for _ in range(self.steps):
            if not len(open_):
                break
            slots[open_] = (slots[open_] + 1) & self.mask
            at = self.keys[slots[open_]]
            hit = at == keys[open_]
            found[open_[hit]] = self.ranks[slots[open_[hit]]]
            open_ = open_[~hit & (at != 2**64 - 1)]
        return found

    def merge_rows(self, pieces: list[bytes]) -> list[np.ndarray]:
        """The ids of pieces of similar length, as rows of one padded matrix.

        In every round each row merges its leftmost pair of the lowest rank and
        closes the gap; rows without such a pair are done and leave the matrix.
        """
        done: list = [None] * len(pieces)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        width = int(sizes.max())
        ids = np.full((len(pieces), width), -1, np.int32)
        ids[np.arange(width) < sizes[:, None]] = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        rows = np.arange(len(pieces))
        ranks = np.full((len(pieces), width), NONE, np.int32)
        inside = np.arange(1, width) < sizes[:, None]
        ranks[:, :-1][inside] = self.of(ids[:, :-1][inside], ids[:, 1:][inside])
        while len(rows):
            at = ranks.argmin(1)
            best = ranks[np.arange(len(rows)), at]
            over = best == NONE
            if over.any():
                for k in np.flatnonzero(over):
                    done[rows[k]] = ids[k, : sizes[k]].astype(np.uint32)
                ids, ranks, sizes, rows, at, best = (x[~over] for x in (ids, ranks, sizes, rows, at, best))
                if not len(rows):
                    break
                width = int(sizes.max())
                ids, ranks = ids[:, :width], ranks[:, :width]
            here = np.arange(len(rows))
            after = np.arange(width - 1) > at[:, None]
            ids[:, :-1] = np.where(after, ids[:, 1:], ids[:, :-1])
            ranks[:, :-1] = np.where(after, ranks[:, 1:], ranks[:, :-1])
            ids[:, -1], ranks[:, -1] = -1, NONE
            ids[here, at] = best
            sizes = sizes - 1
            ranks[here, at] = NONE
            right = np.flatnonzero(at < sizes - 1)
            ranks[right, at[right]] = self.of(best[right], ids[right, at[right] + 1])
            left = np.flatnonzero(at > 0)
            ranks[left, at[left] - 1] = self.of(ids[left, at[left] - 1], best[left])
        return done

    def merge_long(self, piece: bytes) -> np.ndarray:
        """The ids of one long piece: the same merges in the same order, taken from a heap."""
        ids = self.single[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))

        def pair(a: int, b: int) -> int | None:
            return self.pairs.get(ids[a] << 32 | ids[b])

        heap = [(r, k) for k in range(len(ids) - 1) if (r := pair(k, k + 1)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, k = heapq.heappop(heap)
            right = after[k]
            if ids[k] < 0 or right >= len(ids) or pair(k, right) != rank:
                continue
            ids[k], ids[right], after[k] = rank, -1, after[right]
            if after[k] < len(ids):
                before[after[k]] = k
                if (r := pair(k, after[k])) is not None:
                    heapq.heappush(heap, (r, k))
            if before[k] >= 0 and (r := pair(before[k], k)) is not None:
                heapq.heappush(heap, (r, before[k]))
        return np.array([x for x in ids if x >= 0], np.uint32)

    def encode(self, pieces: list[str]) -> list[np.ndarray]:
        """The ids of each piece, worked out in groups of similar length."""
        raw = [p.encode() for p in pieces]
        codes: list = [None] * len(raw)
        groups: dict[int, list[int]] = {}
        for k, piece in enumerate(raw):
            if not piece:
                codes[k] = np.zeros(0, np.uint32)
            elif len(piece) > LONGEST_ROW:
                codes[k] = self.merge_long(piece)
            else:
                groups.setdefault(-(-len(piece) // 4) if len(piece) < 32 else 8 * len(piece).bit_length(), []).append(k)
        for group in groups.values():
            for k in range(0, len(group), 1 << 14):
                some = group[k : k + (1 << 14)]
                for at, ids in zip(some, self.merge_rows([raw[i] for i in some]), strict=True):
                    codes[at] = ids
        return codes


@functools.cache
def ranks(path: str) -> Ranks:
    return Ranks(path)


@functools.cache
def codes(path: str) -> PieceCodes:
    """Known pieces of a rank file; a worker process keeps them from task to task."""
    return PieceCodes(ranks(path).encode)


def with_column(batch: pa.RecordBatch, names: list[str], new: dict[str, pa.Array]) -> pa.RecordBatch:
    """The columns ``names`` of ``batch``, with those in ``new`` replaced or added."""
    return pa.RecordBatch.from_arrays([new[n] if n in new else batch.column(n) for n in names], names)


def encode(docs: DataFrame, path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` and ``token_ids`` in place of the text.

    ``token_ids`` holds the ids as little-endian unsigned 32-bit integers.
    ``path`` names a file of ranks, readable on every machine. Null and empty
    texts have no tokens. Columns of the same names are replaced.
    """
    import regex

    split = regex.compile(SPLIT)
    kept = docs.drop("n_tokens", "token_ids")
    others = [f for f in kept.schema if f.name != text_col]
    schema = type(kept.schema)(others).add("n_tokens", "long").add("token_ids", "binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = codes(path)
        for batch in slices(batches, text_col):
            pieces = [split.findall(t or "") for t in batch.column(text_col).to_pylist()]
            ids, lengths = known([p for doc in pieces for p in doc])
            ends = np.append(0, np.cumsum(lengths))[np.cumsum([0, *map(len, pieces)])]
            data = ids.astype("<u4").tobytes()
            cut = [data[4 * a : 4 * b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
            yield with_column(
                batch, schema.names, {"n_tokens": pa.array(np.diff(ends)), "token_ids": pa.array(cut, pa.binary())}
            )

    return kept.mapInArrow(run, schema)


def decode(tokens: DataFrame, path: str) -> DataFrame:
    """``tokens`` with ``decoded``, the bytes that ``token_ids`` stand for; null ids give no bytes."""
    kept = tokens.drop("decoded")
    schema = type(kept.schema)(list(kept.schema)).add("decoded", "binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ranks(path)
        for batch in slices(batches, "token_ids"):
            decoded = []
            for data in batch.column("token_ids").to_pylist():
                ids = np.frombuffer(data or b"", "<u4")
                decoded.append(table.bytes[spread(table.starts[ids], table.lengths[ids])].tobytes())
            yield with_column(batch, schema.names, {"decoded": pa.array(decoded, pa.binary())})

    return kept.mapInArrow(run, schema)


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and return checksums of both."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokens = encode(read_table(spark, folder, "documents").select("doc_id", "text"), path)
    return decode(tokens, path).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
