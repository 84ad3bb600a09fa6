"""Removal of lines that many documents share, looked up in minimal perfect hash tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from chartlytics.llm.texts import read_table, saved, slices

#: White space that a line's key leaves out at both ends.
SPACE = b" \t\n\x0b\f\r"
#: Lines that one shard of the index holds on average.
SHARD_LINES = 1 << 16
#: Bytes of index that tasks hold at once; a larger index is probed in several passes.
PASS_BYTES = 64 << 20
GOLDEN = 0x9E3779B97F4A7C15


def mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """Hashes of ``keys`` that differ from level to level."""
    x = keys ^ np.uint64((level + 1) * GOLDEN % 2**64)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class LineTable:
    """A minimal perfect hash over line hashes, with arrays of fingerprints and counts at its places.

    Each level is an array of bits. A key takes the first level where no other
    key of that level shares its bit, and its place is the number of bits set
    before its own.
    """

    def __init__(self, levels: list[np.ndarray], prints: np.ndarray, counts: np.ndarray) -> None:
        self.levels, self.prints, self.counts = levels, prints, counts
        self.ranks, before = [], 0
        for bits in levels:
            self.ranks.append(before + np.cumsum(bits, dtype=np.int64) - bits)
            before += int(bits.sum())

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray) -> LineTable:
        """The table of distinct ``keys`` and their ``counts``."""
        levels, left = [], keys
        while len(left):
            at = (mixed(left, len(levels)) % np.uint64(2 * len(left))).astype(np.int64)
            levels.append(np.bincount(at, minlength=2 * len(left)) == 1)
            left = left[~levels[-1][at]]
        table = cls(levels, keys, counts)
        places = table.places(keys)
        table.prints, table.counts = np.empty_like(keys), np.empty_like(counts)
        table.prints[places], table.counts[places] = keys, counts
        return table

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key; keys outside the table get any place, or -1."""
        places, open_ = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks, strict=True)):
            at = (mixed(keys[open_], level) % np.uint64(len(bits))).astype(np.int64)
            hit = bits[at]
            places[open_[hit]] = ranks[at[hit]]
            open_ = open_[~hit]
        return places

    def count(self, keys: np.ndarray) -> np.ndarray:
        """How many documents hold each line; 0 for lines outside the table."""
        if not len(self.prints):
            return np.zeros(len(keys), np.int64)
        places = self.places(keys)
        return np.where((places >= 0) & (self.prints[places] == keys), self.counts[places], 0)

    def packed(self) -> tuple[bytes, list[int], bytes, bytes]:
        bits = np.concatenate([np.zeros(0, bool), *self.levels])
        return np.packbits(bits).tobytes(), [len(b) for b in self.levels], self.prints.tobytes(), self.counts.tobytes()

    @classmethod
    def unpacked(cls, bits: bytes, sizes: list[int], prints: bytes, counts: bytes) -> LineTable:
        flat = np.unpackbits(np.frombuffer(bits, np.uint8))[: sum(sizes)].astype(bool)
        levels = np.split(flat, np.cumsum(sizes)[:-1]) if len(sizes) else []
        return cls(levels, np.frombuffer(prints, np.uint64), np.frombuffer(counts, np.int64))


def line_hashes(text: str | None) -> np.ndarray:
    """A hash of each line's key: stripped, A-Z in lower case; lines without a key get 0."""
    keys = [line.strip(SPACE) for line in (text or "").encode().lower().split(b"\n")]
    return np.fromiter((xxh3_64_intdigest(k) or 1 if k else 0 for k in keys), np.uint64, len(keys))


def common_lines(docs: DataFrame, min_docs: int, text_col: str) -> DataFrame:
    """Hashes (``line``) of the lines found in at least ``min_docs`` rows, with their ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            found = [np.unique(line_hashes(t)) for t in batch.column(text_col).to_pylist()]
            lines, counts = np.unique(np.concatenate(found), return_counts=True)
            kept = lines != 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(lines[kept].view(np.int64)), pa.array(counts[kept])], ["line", "docs"]
            )

    counted = docs.select(text_col).mapInArrow(run, "line long, docs long")
    return counted.groupBy("line").agg(F.sum("docs").alias("docs")).filter(F.col("docs") >= min_docs)


def line_index(lines: DataFrame) -> tuple[DataFrame, int]:
    """One row per shard of ``lines`` with its packed ``LineTable``, and the number of shards.

    The upper half of a line's hash, modulo that number, tells its shard.
    """
    lines = saved(lines, "common-lines")
    shards = max(1, -(-lines.count() // SHARD_LINES))

    def build(group: pa.Table) -> pa.Table:
        keys = group.column("line").to_numpy().view(np.uint64)
        bits, sizes, prints, counts = LineTable.build(keys, group.column("docs").to_numpy()).packed()
        row = {"shard": group.column("shard")[:1], "bits": [bits], "sizes": pa.array([sizes], pa.list_(pa.int64()))}
        return pa.table(row | {"prints": [prints], "counts": [counts]})

    schema = "shard long, bits binary, sizes array<long>, prints binary, counts binary"
    dealt = lines.withColumn("shard", F.shiftrightunsigned("line", 32) % shards)
    return saved(dealt.groupBy("shard").applyInArrow(build, schema), "line-index"), shards


def drop_common_lines(docs: DataFrame, min_docs: int, text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` of its rows share.

    Lines are compared without white space at their ends and with A-Z in lower
    case; blank lines always stay. The lines to drop are indexed in sharded
    minimal perfect hash tables, and documents look their lines up there, so
    texts and lines are never joined. Tasks hold at most ``PASS_BYTES`` of the
    index; a larger one is probed in several passes.

    Adds ``n_lines`` (before dropping; null and empty texts have one empty
    line) and ``n_dropped``, replacing columns of these names. Null texts
    become empty. Repeated rows count as separate documents.
    """
    index, count = line_index(common_lines(docs, min_docs, text_col))
    weight = F.length("bits") * 9 + F.length("prints") + F.length("counts")
    sizes = index.agg(F.sum(weight)).first()[0] or 0
    passes = max(1, -(-sizes // PASS_BYTES))
    kept = docs.drop("n_lines", "n_dropped").withColumns(
        {"n_lines": F.lit(None).cast("long"), "n_dropped": F.lit(0).cast("long")}
    )
    for k in range(passes):
        shards = {r.shard: r[1:] for r in index.filter(F.pmod("shard", F.lit(passes)) == k).collect()}
        kept = probed(kept if k == 0 else saved(kept, "line-pass"), shards, count, text_col)
    return kept


def found_in(tables: dict[int, LineTable], hashes: np.ndarray, count: int) -> np.ndarray:
    """Whether each line is in the table of its shard, of ``count`` shards; lines of shards not given are not."""
    shards = (hashes >> np.uint64(32)) % np.uint64(count)
    order = np.argsort(shards, kind="stable")
    present, firsts = np.unique(shards[order], return_index=True)
    found = np.zeros(len(hashes), bool)
    for shard, rows in zip(present.tolist(), np.split(order, firsts[1:]), strict=True):
        if shard in tables:
            found[rows] = tables[shard].count(hashes[rows]) > 0
    return found


def probed(docs: DataFrame, packed: dict[int, tuple], count: int, text_col: str) -> DataFrame:
    """``docs`` without the lines found in the given shards of the index, which has ``count``."""
    shared = docs.sparkSession.sparkContext.broadcast(packed)
    schema = docs.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = {
            shard: LineTable.unpacked(*(x if isinstance(x, list) else bytes(x) for x in table))
            for shard, table in shared.value.items()
        }
        for batch in slices(batches, text_col):
            texts = [t or "" for t in batch.column(text_col).to_pylist()]
            hashes = [line_hashes(t) for t in texts]
            common = found_in(tables, np.concatenate(hashes), count)
            sizes = np.fromiter(map(len, hashes), np.int64, len(hashes))
            flags = np.split(common, np.cumsum(sizes)[:-1])
            dropped = np.fromiter((f.sum() for f in flags), np.int64, len(flags))
            for k in np.flatnonzero(dropped):
                lines = texts[k].split("\n")
                texts[k] = "\n".join(x for x, gone in zip(lines, flags[k].tolist(), strict=True) if not gone)
            first = batch.column("n_lines").fill_null(0).to_numpy(zero_copy_only=False)
            new = {
                text_col: pa.array(texts, batch.column(text_col).type),
                "n_lines": pa.array(np.where(first > 0, first, sizes)),
                "n_dropped": pa.array(dropped + batch.column("n_dropped").to_numpy(zero_copy_only=False)),
            }
            yield pa.RecordBatch.from_arrays([new.get(n, batch.column(n)) for n in schema.names], schema.names)

    return docs.mapInArrow(run, schema)


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the lines found in ten documents or more; returns counts and the checksum of what stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_common_lines(docs, min_docs=10).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )
