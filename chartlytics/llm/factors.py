"""Removal of repeated word sequences by parsing documents against earlier text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlytics.llm.repeats import (
    HASHED_BYTES,
    Sampled,
    across_groups,
    keyed,
    repeated_pieces,
    run_hashes,
    span_arrays,
    with_spans,
    word_bounds,
    word_symbols,
)
from chartlytics.llm.texts import read_table, slices, utf8

#: Words of the runs that windows are sampled by.
RUN = 5


def references(ids: np.ndarray, rows: np.ndarray, starts: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """The first occurrence of each window, given the document, row, start and hash of the words of all."""
    order = np.lexsort((starts, rows, ids, windows))
    fresh = np.append(True, windows[order][1:] != windows[order][:-1])
    source = np.empty(len(order), np.int64)
    source[order] = order[np.flatnonzero(fresh)[np.cumsum(fresh) - 1]]
    return source


def parsed(rows: np.ndarray, starts: np.ndarray, source: np.ndarray) -> tuple[np.ndarray, ...]:
    """Greedy factors of documents against the earliest text with the same words.

    The arguments describe windows: their row and start, and their ``references``.
    A factor starts at a window that also occurs earlier and goes on as long as
    the next window continues in the same place of the reference; where it ends,
    the next window is looked up afresh, so no match is lost at a boundary.

    Returns the windows where factors start, the number of windows of each, and
    the windows that they copy.
    """
    same = (rows == rows[source]) & (starts == starts[source])
    copied = np.flatnonzero(~same)
    goes_on = np.zeros(len(copied), bool)
    a, b = copied[1:], copied[:-1]
    goes_on[1:] = (
        (rows[a] == rows[b])
        & (starts[a] == starts[b] + 1)
        & (rows[source[a]] == rows[source[b]])
        & (starts[source[a]] == starts[source[b]] + 1)
    )
    first = np.flatnonzero(~goes_on)
    return copied[first], np.diff(np.append(first, len(copied))), source[copied[first]]


def repeated_factors(rows: DataFrame, width: int, id_col: str, text_col: str) -> DataFrame:
    """Factors of ``width`` or more words that also start earlier in the corpus.

    ``rows`` comes from ``keyed``. Returns ``row``, ``id``, ``start`` and ``end``
    of each factor in words, and ``source_id`` and ``source_start`` of earlier text
    that it repeats. A long repeat comes as several factors that overlap.

    The reference is dealt to blocks by content, and every document is parsed
    against every block that can hold a match for it.
    """
    names = ["row", "id", "start", "end", "source_id", "source_start"]

    def hashes(text: np.ndarray, offsets: np.ndarray, sampled: Sampled, first: int, last: int) -> bytes:
        if getattr(sampled, "windows", None) is None:
            sampled.windows = run_hashes(sampled.running, width)
        return sampled.windows[first : last + 1].tobytes()

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        columns = ("part", "row", "id", "start", "windows")
        piece = {n: np.concatenate([b.column(n).fill_null(-(2**63)).to_numpy(zero_copy_only=False) for b in parts]) for n in columns}
        windows = np.frombuffer(b"".join(x for b in parts for x in b.column("piece").to_pylist()), np.uint64)
        count = piece["windows"]
        ids, rows_ = np.repeat(piece["id"], count), np.repeat(piece["row"], count)
        starts = np.repeat(piece["start"] - np.cumsum(count) + count, count) + np.arange(len(windows))
        source = references(ids, rows_, starts, windows)
        factors = factors_of(ids, rows_, starts, source)
        yield pa.RecordBatch.from_arrays([*factors.columns, pa.nulls(factors.num_rows, pa.int64())], [*names, "window"])
        first = np.flatnonzero((source == np.arange(len(source))) & np.repeat(piece["part"] > 0, count))
        waiting = [rows_[first], ids[first], starts[first], starts[first] + width, ids[first], starts[first], windows[first].view(np.int64)]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, waiting)), [*names, "window"])

    def factors_of(ids: np.ndarray, rows_: np.ndarray, starts: np.ndarray, source: np.ndarray) -> pa.RecordBatch:
        at, length, source = parsed(rows_, starts, source)
        columns = [rows_[at], ids[at], starts[at], starts[at] + length - 1 + width, ids[source], starts[source]]
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names)

    def match(windows: dict[str, np.ndarray]) -> pa.RecordBatch:
        ids, rows_, starts = windows["id"], windows["row"], windows["start"]
        return factors_of(ids, rows_, starts, references(ids, rows_, starts, windows["window"]))

    pieces = repeated_pieces(rows, word_symbols, width, RUN, hashes, id_col, text_col)
    schema = ", ".join(f"{n} long" for n in names)
    return across_groups(pieces.mapInArrow(parse, f"{schema}, window long"), match, schema)


def drop_repeats(docs: DataFrame, width: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the words covered by ``width``-word windows that also start earlier.

    Earlier means in a document with a smaller id, or before in the same one.
    Windows are judged on the input. The first occurrence stays, and so do the
    line breaks and blanks around the words that stay. Adds ``n_words`` and
    ``n_removed``, replacing columns of these names.

    Null texts become empty and have no words. Rows that repeat both id and text
    are one document and are treated alike; rows that share an id only are
    ordered by a hash of their text. Null ids count as smallest. Ids must be
    whole numbers.
    """
    rows = keyed(docs.drop("n_words", "n_removed"), id_col, text_col)
    spans = repeated_factors(rows, width, id_col, text_col).select("row", "start", "end")
    marked = with_spans(rows, spans)
    schema = type(marked.schema)([f for f in marked.schema if f.name not in ("_row", "_spans")])
    schema = schema.add("n_words", "long").add("n_removed", "long")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col, HASHED_BYTES):
            text, offsets = utf8(batch.column(text_col))
            starts, _ = word_bounds(text, offsets)
            firsts = np.searchsorted(starts, offsets)
            edges = np.append(starts, len(text))
            kept = np.ones(len(text) + 1, bool)
            removed = np.zeros(batch.num_rows, np.int64)
            for k in range(batch.num_rows):
                for a, b in zip(*span_arrays(batch.column("_spans"), k), strict=True):
                    kept[edges[firsts[k] + a] : min(edges[firsts[k] + b], offsets[k + 1])] = False
                    removed[k] += b - a
            ends = np.append(0, np.cumsum(kept[:-1]))[offsets]
            data = text[kept[:-1]].tobytes()
            texts = [data[a:b].decode() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
            new = {
                text_col: pa.array(texts, batch.column(text_col).type),
                "n_words": pa.array(np.diff(firsts)),
                "n_removed": pa.array(removed),
            }
            yield pa.RecordBatch.from_arrays([new[n] if n in new else batch.column(n) for n in schema.names], schema.names)

    return marked.mapInArrow(cut, schema)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Drop repeated runs of twenty words or more; returns counts and the checksum of the words that stay."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    words = F.array_join(F.array_remove(F.split("text", r"[\x20\x09-\x0D]+", -1), ""), " ")
    return drop_repeats(docs, width=20).select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
