"""Packing token sequences into windows of nearly equal fill by multiway differencing."""

from __future__ import annotations

import functools
import heapq
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlytics.llm.pieces import REMEMBERED, PieceCodes
from chartlytics.llm.texts import read_table, slices

#: Windows that are balanced against each other.
WINDOWS = 256
#: Tokens of a window that a balanced group leaves free on average.
SLACK = 8
#: Pieces are cut to a multiple of this, and the rest evens the windows out.
GRAIN = 128

#: Columns of a packed piece beside the document's id.
PACKED = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def balanced(sizes: np.ndarray, ways: int) -> np.ndarray:
    """Deal ``sizes`` into ``ways`` sets of nearly equal sums; returns the set of each.

    Karmarkar-Karp differencing: every size starts as a partition with one
    filled set. The two partitions with the largest spreads are merged, the
    fullest sets of one with the emptiest of the other, until one is left.
    """
    if len(sizes) == 0:
        return np.zeros(0, np.int64)
    singles = np.zeros((len(sizes), ways), np.int64)
    singles[:, -1] = sizes
    sums = list(singles)
    spreads = [(-int(size), k) for k, size in enumerate(sizes)]
    heapq.heapify(spreads)
    merges = []
    while len(spreads) > 1:
        _, a = heapq.heappop(spreads)
        _, b = heapq.heappop(spreads)
        merged = sums[a] + sums[b][::-1]
        order = np.argsort(merged, kind="stable")
        sums[a] = sums[b] = None
        merges.append((a, b, order))
        sums.append(merged[order])
        heapq.heappush(spreads, (int(sums[-1][0] - sums[-1][-1]), len(sums) - 1))
    sets = {len(sums) - 1: np.arange(ways)}
    for at in range(len(merges) - 1, -1, -1):
        a, b, order = merges[at]
        labels = np.empty(ways, np.int64)
        labels[order] = sets.pop(len(sizes) + at)
        sets[a], sets[b] = labels, labels[::-1]
    return np.array([sets[k][-1] for k in range(len(sizes))])


def fitted(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each size: as few balanced windows as hold all, one more while any overflows."""
    ways = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = balanced(sizes, ways)
        if np.bincount(window, sizes, ways).max(initial=0) <= capacity:
            return window
        ways += 1


class Packer:
    """Cuts token sequences into pieces and deals them into windows, one balanced group at a time."""

    def __init__(self, capacity: int, first_window: int) -> None:
        self.capacity, self.window = capacity, first_window
        self.room = WINDOWS * (capacity - SLACK)
        self.open: list[tuple] = []
        self.held = 0

    def piece(self, doc: object, ids: np.ndarray, start: int, end: int) -> tuple:
        return doc, start, end - start, zlib.crc32(ids[start:end].astype("<u4").tobytes()), len(ids)

    def add(self, doc: object, ids: np.ndarray) -> Iterator[tuple]:
        """Take one document; yields the pieces of every window that is full."""
        start = 0
        while start + self.capacity <= len(ids):
            yield *self.piece(doc, ids, start, start + self.capacity), self.window, 0
            self.window += 1
            start += self.capacity
        while start < len(ids):
            left = min(len(ids) - start, self.room - self.held)
            end = start + (left // GRAIN * GRAIN or left)
            self.open.append(self.piece(doc, ids, start, end))
            self.held += end - start
            start = end
            if self.held == self.room:
                yield from self.close()

    def close(self) -> Iterator[tuple]:
        """Balance the open pieces and yield them with their windows and offsets."""
        if not self.open:
            return
        sizes = np.array([p[2] for p in self.open])
        windows = fitted(sizes, self.capacity)
        used, windows = np.unique(windows, return_inverse=True)
        order = np.argsort(windows, kind="stable")
        before = np.cumsum(sizes[order]) - sizes[order]
        firsts = before[np.searchsorted(windows[order], np.arange(len(used)))]
        for k, offset in zip(order, before - firsts[windows[order]], strict=True):
            yield *self.open[k], self.window + int(windows[k]), int(offset)
        self.window += len(used)
        self.open, self.held = [], 0


def chunks(text: str | None) -> list[str]:
    """Parts of a text that the tokenizer treats alone: cut at blanks and between a word and its full stop or comma."""
    lower = (text or "").encode().lower().replace(b"\n", b" ")
    return re.sub(rb"([a-z])([.,])", rb"\1 \2", lower).decode().split(" ")


@functools.cache
def word_codes(path: str, remembered: int = REMEMBERED) -> PieceCodes:
    """Codes of ``chunks`` by the tokenizer file ``path``, which lower-cases text and drops white space.

    A worker process keeps them from task to task.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    last = np.zeros(tokenizer.get_vocab_size(), bool)
    last[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def encode(new: list[str]) -> list:
        """Plain words are encoded together, as the ids that end a word tell them apart; others one by one."""
        plain = [w for w in new if w.isascii() and w.isalpha()]
        ids = np.array(tokenizer.encode_batch_fast([" ".join(plain)], add_special_tokens=False)[0].ids, np.uint32)
        known = dict(zip(plain, np.split(ids, np.flatnonzero(last[ids])[:-1] + 1), strict=True)) if plain else {}
        others = [w for w in new if w not in known]
        known.update(zip(others, (e.ids for e in tokenizer.encode_batch_fast(others, add_special_tokens=False)), strict=True))
        return [known[w] for w in new]

    return PieceCodes(encode, remembered)


def packed_pieces(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    remembered: int = REMEMBERED,
) -> DataFrame:
    """Cut all documents into pieces and pack these into windows of at most ``capacity`` tokens.

    A document is its tokens and ``end_id``; null and empty texts are the end
    alone. Documents fill whole windows first. What is left of them is gathered
    in groups of ``WINDOWS`` windows, whose fill the differencing evens out.
    Each task packs its own documents, so no text or token is shuffled. It keeps
    the ids of ``remembered`` words: more save time and take memory.

    Returns one row per piece: the id column, ``start`` and ``length`` of the
    piece in its document, the checksum of its ids, the document's tokens, the
    window (``sequence_id``) and the gapless ``offset`` there. Repeated rows
    and ids are packed as separate documents; an empty table gives no rows.
    """
    kept = docs.select(F.col(id_col), F.col(text_col))
    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, {PACKED}"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = word_codes(tokenizer, remembered)
        packer = Packer(capacity, TaskContext.get().partitionId() << 33)
        kind = None

        def rows_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True))
            arrays = [pa.array(columns[0], kind), *(pa.array(c, pa.int64()) for c in columns[1:])]
            return pa.RecordBatch.from_arrays(arrays, [id_col, *PACKED.replace(" long", "").split(", ")])

        for batch in slices(batches, text_col):
            kind = batch.schema.field(id_col).type
            parts = [chunks(t) for t in batch.column(text_col).to_pylist()]
            ids, lengths = codes([c for doc in parts for c in doc])
            sizes = np.add.reduceat(lengths, np.cumsum([0, *map(len, parts[:-1])]))
            rows: list[tuple] = []
            for doc, part in zip(batch.column(id_col).to_pylist(), np.split(ids, np.cumsum(sizes)[:-1]), strict=True):
                rows += packer.add(doc, np.append(part, np.uint32(end_id)))
            if rows:
                yield rows_of(rows)
        if rows := list(packer.close()):
            yield rows_of(rows)

    return kept.mapInArrow(pack, schema)


def tokenizer_file(folder: str | None = None) -> str:
    """Path of the word tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents in windows of 2048 tokens, each document closed by id 1."""
    return packed_pieces(read_table(spark, folder, "documents"), tokenizer_file(tokenizers), 1, 2048, remembered=800_000)
