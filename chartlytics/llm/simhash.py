"""Near-duplicate documents by SimHash fingerprints, searched with vantage-point trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from chartlytics.llm.components import components, local_roots
from chartlytics.llm.texts import read_table, saved, slices

SEED = 42
#: Blocks of fingerprint bits beyond the allowed distance; at least as many agree in every near pair.
SHARED_BLOCKS = 2
#: Fingerprints that are compared directly at the leaves of a tree.
LEAF = 64


def simhash(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text's ``shingle``-word runs, A-Z in lower case; 0 without words.

    A bit is set if over half of the runs' hashes have it set, repeats included.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = [b" ".join(words)] if len(words) < shingle else map(b" ".join, zip(*(words[k:] for k in range(shingle)), strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, runs, repeat(SEED)), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    most = 2 * bits.sum(0, dtype=np.int64) > len(hashes)
    return int(np.packbits(most, bitorder="little").view(np.uint64)[0])


def with_simhash(docs: DataFrame, shingle: int, text_col: str = "text") -> DataFrame:
    """``docs`` with ``simhash``, the fingerprint as a signed long, in place of the text."""
    kept = docs.drop("simhash")
    schema = type(kept.schema)([f for f in kept.schema if f.name != text_col]).add("simhash", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            prints = [simhash(t, shingle) for t in batch.column(text_col).to_pylist()]
            columns = [batch.column(n) for n in schema.names[:-1]]
            column = pa.array(np.array(prints, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([*columns, column], schema.names)

    return kept.mapInArrow(run, schema)


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def tree_links(prints: np.ndarray, left: np.ndarray, right: np.ndarray | None, most: int) -> Iterator[tuple]:
    """Links between ``left`` and ``right`` rows of ``prints``, or within ``left``, at most ``most`` bits apart.

    The rows are split by their distance to a vantage point. By the triangle
    inequality only rows within ``most`` of the boundary can have near rows on
    the other side, so those bands are searched against each other and all else
    stays in its own half. Of rows that are near in a leaf, each is linked to
    its first near row and to the first of every near group it joins.
    """
    if len(left) == 0 or (right is not None and len(right) == 0):
        return
    both = left if right is None else np.concatenate([left, right])
    if len(both) > LEAF:
        far = distance(prints[both], prints[both[0]])
        middle = int(np.median(far))
        middle -= middle == far.max()
        if middle >= far.min():
            mine = far[: len(left)]
            inner, outer = left[mine <= middle], left[mine > middle]
            near_in, near_out = left[(mine <= middle) & (mine > middle - most)], left[(mine > middle) & (mine <= middle + most)]
            if right is None:
                if max(len(inner), len(outer), len(near_in) + len(near_out)) < len(left):
                    yield from tree_links(prints, inner, None, most)
                    yield from tree_links(prints, outer, None, most)
                    yield from tree_links(prints, near_in, near_out, most)
                    return
            else:
                others = far[len(left) :]
                inner_low, outer_low = right[others <= middle + most], right[others > middle - most]
                if len(inner) + len(inner_low) < len(both) and len(outer) + len(outer_low) < len(both):
                    yield from tree_links(prints, inner, inner_low, most)
                    yield from tree_links(prints, outer, outer_low, most)
                    return
    for first in range(0, len(left), 1024):
        some = left[first : first + 1024]
        for second in range(0, len(left if right is None else right), 1024):
            others = (left if right is None else right)[second : second + 1024]
            a, b = np.nonzero(distance(prints[some][:, None], prints[others]) <= most)
            yield some[a], others[b]


def shard_links(prints: np.ndarray, shards: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """For every row near another of its shard, a link to the first row that it reaches there.

    Rows are sorted by shard. Small shards are compared row by row at once,
    larger ones with a tree each.
    """
    firsts = np.flatnonzero(np.append(True, shards[1:] != shards[:-1]))
    sizes = np.diff(np.append(firsts, len(shards)))
    small = np.repeat(sizes <= LEAF, sizes)
    ends = np.repeat(firsts + sizes, sizes)
    found, rows, step = [], np.flatnonzero(small), 0
    while len(rows):
        step += 1
        rows = rows[rows + step < ends[rows]]
        near = rows[distance(prints[rows], prints[rows + step]) <= most]
        found.append((near, near + step))
    for k in np.flatnonzero(sizes > LEAF):
        group = np.arange(firsts[k], firsts[k] + sizes[k])
        roots = group
        for a, b in tree_links(prints, group, None, most):
            roots = roots[local_roots(len(group), np.append(a - group[0], np.arange(len(group))), np.append(b - group[0], roots - group[0]))]
        found.append((group, roots))
    a, b = (np.concatenate(x) if found else np.zeros(0, np.int64) for x in (list(zip(*found, strict=True)) or ([], [])))
    roots = local_roots(len(prints), a, b)
    linked = np.flatnonzero(roots != np.arange(len(prints)))
    return linked, roots[linked]


def near_links(prints: DataFrame, most: int) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct fingerprints ``simhash`` up to ``most`` bits apart.

    Shards by plain distance from a vantage point would overlap in most of
    their rows, as random fingerprints lie at nearly equal distances. So the
    bits are cut into ``most + SHARED_BLOCKS`` blocks: a near pair agrees in at
    least ``SHARED_BLOCKS`` of them, and each choice of blocks deals the
    fingerprints into shards that agree there. Within a shard, vantage-point
    trees find the near pairs. Pairs within a group of near fingerprints are
    not all returned, but their links connect the group.
    """
    blocks = most + SHARED_BLOCKS
    edges = [round(64 * k / blocks) for k in range(blocks + 1)]
    masks = [
        sum(((1 << (edges[k + 1] - edges[k])) - 1) << edges[k] for k in chosen)
        for chosen in combinations(range(blocks), SHARED_BLOCKS)
    ]
    signed = np.array(masks, np.uint64).view(np.int64).tolist()
    keys = F.explode(
        F.array(*(F.xxhash64(F.lit(k), F.col("simhash").bitwiseAND(F.lit(m))) for k, m in enumerate(signed)))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column("simhash").to_numpy(), b.column("shard").to_numpy()) for b in batches if b.num_rows]
        if not parts:
            return
        prints, shards = map(np.concatenate, zip(*parts, strict=True))
        order = np.lexsort((prints, shards))
        prints = prints[order]
        a, b = shard_links(prints.view(np.uint64), shards[order], most)
        links = np.unique(np.stack([prints[a], prints[b]]), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1])], ["a", "b"])

    dealt = prints.select("simhash", keys.alias("shard")).repartition("shard")
    return dealt.mapInArrow(run, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, shingle: int, most: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document's ``simhash`` and ``component_id``, the smallest id that near fingerprints lead to.

    Two documents are linked if their fingerprints differ in at most ``most``
    bits. Texts without words share fingerprint 0 and are linked like others.
    Repeated rows return repeated rows; null ids count as larger than others,
    and a component of null ids alone has a null id. An empty table gives no rows.
    """
    printed = saved(with_simhash(docs.select(id_col, text_col), shingle, text_col), "simhash")
    nodes = printed.groupBy("simhash").agg(F.min(id_col).alias("first"))
    found = components(near_links(nodes, most)).select(F.col("node").alias("simhash"), "component")
    joined = nodes.join(found, "simhash", "left").withColumn("component", F.coalesce("component", "simhash"))
    firsts = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    ids = joined.join(firsts, "component").select("simhash", "component_id")
    return printed.join(ids, "simhash").select(id_col, "simhash", "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Four-word fingerprints of all documents and their groups at up to four differing bits."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle=4, most=4).select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"
    )
