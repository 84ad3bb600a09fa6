"""Removal of repeated byte strings with a growing family of suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlytics.llm.pieces import spread
from chartlytics.llm.repeats import (
    BYTE_VALUES,
    HASHED_BYTES,
    Sampled,
    across_groups,
    byte_symbols,
    keyed,
    repeated_pieces,
    run_hashes,
    span_arrays,
    sums,
    with_spans,
)
from chartlytics.llm.texts import read_table, slices, utf8

#: Bytes of the runs that windows are sampled by.
RUN = 32


class SuffixFamily:
    """Suffix arrays of growing size over the text seen so far.

    Only matches of a fixed length count, so suffixes are sorted by a hash of
    that many first bytes. A new batch gets its own array and is scanned along
    the existing ones for equal suffixes. Arrays of similar size are then
    merged, so there are never more than the logarithm of the number of batches.
    """

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.repeated: list[np.ndarray] = []

    def add(self, suffixes: np.ndarray, places: np.ndarray) -> None:
        """Take the hashes of a batch of suffixes and the numbers they go by."""
        order = np.argsort(suffixes, kind="stable")
        new = self.once(suffixes[order], places[order])
        for old, old_places in self.levels:
            at = np.minimum(np.searchsorted(old, new[0]), len(old) - 1)
            match = old[at] == new[0]
            self.repeated += [new[1][match], old_places[at[match]]]
        self.levels.append(new)
        while len(self.levels) > 1 and len(self.levels[-2][0]) <= 2 * len(self.levels[-1][0]):
            (a, b), (c, d) = self.levels.pop(), self.levels.pop()
            keys = np.concatenate([c, a])
            order = np.argsort(keys, kind="stable")
            self.levels.append(self.once(keys[order], np.concatenate([d, b])[order]))

    def once(self, keys: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keep one of equal neighbours in a sorted array and note all of them as repeated."""
        same = keys[1:] == keys[:-1]
        self.repeated.append(places[np.append(same, False) | np.append(False, same)])
        first = np.append(True, ~same)[: len(keys)]
        return keys[first], places[first]


def repeated_strings(rows: DataFrame, width: int, id_col: str, text_col: str) -> DataFrame:
    """The spans (``row``, ``start``, ``end``, in bytes) covered by ``width``-byte strings that occur twice or more.

    ``rows`` comes from ``keyed``. Pieces of text that may repeat are dealt to
    partitions by content, where they join the partition's ``SuffixFamily``
    batch by batch.
    """

    def bytes_of(text: np.ndarray, offsets: np.ndarray, sampled: Sampled, first: int, last: int) -> bytes:
        return text[first : last + width].tobytes()

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        family, pieces, seen = SuffixFamily(), [], 0
        for batch in slices(batches, "piece", HASHED_BYTES):
            text, offsets = utf8(batch.column("piece"))
            counts = batch.column("windows").to_numpy()
            starts = run_hashes(sums(BYTE_VALUES[text]), width)[spread(offsets[:-1], counts)]
            family.add(starts, np.arange(seen, seen + len(starts)))
            pieces.append([batch.column(n).to_numpy() for n in ("row", "start", "windows", "part")])
            seen += len(starts)
        if not pieces:
            return
        row, start, counts, part = map(np.concatenate, zip(*pieces, strict=True))
        hit = np.zeros(seen + 1, bool)
        for places in family.repeated:
            hit[places] = True
        ends = np.cumsum(counts)
        cut = np.zeros(seen + 1, bool)
        cut[ends] = cut[0] = True
        begins = np.flatnonzero(hit & (cut | np.append(True, ~hit[:-1])))
        stops = np.flatnonzero(hit[:-1] & (cut[1:] | ~hit[1:])) + 1
        piece = np.searchsorted(ends, begins, "right")
        shift = start - ends + counts
        yield spans(row[piece], begins + shift[piece], stops - 1 + shift[piece] + width, pa.nulls(len(piece), pa.int64()))
        for keys, places in family.levels:
            piece = np.searchsorted(ends, places, "right")
            split = part[piece] > 0
            piece, begins = piece[split], (places + shift[piece])[split]
            yield spans(row[piece], begins, begins + width, pa.array(keys[split].view(np.int64)))

    def spans(row: np.ndarray, start: np.ndarray, end: np.ndarray, window: pa.Array) -> pa.RecordBatch:
        columns = [pa.array(row), pa.array(start), pa.array(end), window]
        return pa.RecordBatch.from_arrays(columns, ["row", "start", "end", "window"])

    def match_open(windows: dict[str, np.ndarray]) -> pa.RecordBatch:
        family = SuffixFamily()
        family.add(windows["window"], np.arange(len(windows["window"])))
        at = np.unique(np.concatenate(family.repeated))
        start = windows["start"][at]
        return spans(windows["row"][at], start, start + width, pa.nulls(len(at), pa.int64())).drop_columns(["window"])

    pieces = repeated_pieces(rows, byte_symbols, width, RUN, bytes_of, id_col, text_col)
    found = pieces.mapInArrow(match, "row long, start long, end long, window long")
    return across_groups(found, match_open, "row long, start long, end long")


def drop_repeated_strings(docs: DataFrame, width: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``kept``, the text's UTF-8 bytes outside all ``width``-byte strings that occur twice or more.

    Every occurrence goes, the first included, and strings are judged on the
    input. As a string may start or end inside a character, ``kept`` is binary
    and takes the place of the text. Adds ``n_bytes``, ``n_removed`` and
    ``n_spans``, the number of removed runs, replacing columns of these names.

    Null texts count as empty. Repeated rows are separate texts, so they lose
    what they share if it is long enough. Ids must be whole numbers, and
    ``width`` at least 32.
    """
    rows = keyed(docs.drop("kept", "n_bytes", "n_removed", "n_spans"), id_col, text_col)
    marked = with_spans(rows, repeated_strings(rows, width, id_col, text_col))
    schema = type(marked.schema)([f for f in marked.schema if f.name not in ("_row", "_spans", text_col)])
    schema = schema.add("kept", "binary").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            text, offsets = utf8(batch.column(text_col))
            kept, spans = np.ones(len(text), bool), np.zeros(batch.num_rows, np.int64)
            for k in range(batch.num_rows):
                starts, ends = span_arrays(batch.column("_spans"), k)
                spans[k] = len(starts)
                for a, b in zip((starts + offsets[k]).tolist(), (ends + offsets[k]).tolist(), strict=True):
                    kept[a:b] = False
            stays = np.append(0, np.cumsum(kept))[offsets]
            data = text[kept].tobytes()
            parts = [data[a:b] for a, b in zip(stays[:-1].tolist(), stays[1:].tolist(), strict=True)]
            sizes = np.diff(offsets)
            new = {
                "kept": pa.array(parts, pa.binary()),
                "n_bytes": pa.array(sizes),
                "n_removed": pa.array(sizes - np.diff(stays)),
                "n_spans": pa.array(spans),
            }
            yield pa.RecordBatch.from_arrays([new[n] if n in new else batch.column(n) for n in schema.names], schema.names)

    return marked.mapInArrow(cut, schema)


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Drop all 200-byte strings that occur twice or more; returns counts and the checksum of what stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_strings(docs, width=200).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
