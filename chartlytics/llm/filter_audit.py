"""How text filters interact: what each one removes alone, after others, and on average over all orders.

Word counts come from a sparse document-term matrix in compressed rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlytics.llm.texts import read_table, saved, slices, utf8
from chartlytics.llm.vocabulary import SHARD_BYTES, checked_codes, local_words, word_code

#: The filters, each with a bit: few words, few distinct words, many capitals, symbols, repeated text.
FILTERS = {letter: 1 << k for k, letter in enumerate("ABCDE")}
SYMBOLS = b"#$%&*|"


def term_matrix(docs: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """The document-term matrix of ``docs`` in shards of compressed rows.

    Each shard holds about 8 MB of text: ``rows`` are its documents with the
    columns ``keep`` and the :func:`text_figures`, row k has the cells from
    ``starts[k]`` to ``starts[k + 1]``, and a cell has the place of a word in
    ``words`` and ``columns``, and its occurrences in ``counts``. Words are
    split at ASCII white space; a word has one column, the same in every shard,
    and no other word has it. A null text has no cells, repeated documents have
    a row each, and an empty table gives no shards.
    """
    kept = docs.select(F.col(text_col).alias("text"), *keep)
    fields = [f"`{c}` {kept.schema[c].dataType.simpleString()}" for c in keep]

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SHARD_BYTES):
            lengths, places, words = local_words(part.column("text"))
            cells, counts = np.unique(np.repeat(np.arange(len(lengths)) << 32, lengths) | places, return_counts=True)
            starts = np.searchsorted(cells >> 32, np.arange(part.num_rows + 1))
            row = {c: part.column(c) for c in keep} | text_figures(part.column("text"))
            lists = {
                "rows": pa.StructArray.from_arrays(list(row.values()), list(row)),
                "starts": pa.array(starts.astype(np.int32)),
                "places": pa.array((cells & 0xFFFFFFFF).astype(np.int32)),
                "counts": pa.array(counts.astype(np.int32)),
                "words": words,
            }
            yield pa.RecordBatch.from_pydict({k: pa.ListArray.from_arrays([0, len(v)], v) for k, v in lists.items()})

    row = f"struct<{', '.join(f.replace(' ', ': ', 1) for f in [*fields, *FIGURES])}>"
    schema = f"rows array<{row}>, starts array<int>, places array<int>, counts array<int>, words array<string>"
    local = saved(kept.mapInArrow(shards, schema), "term-shards")
    moved = checked_codes(local)
    return local.withColumn("columns", F.transform("words", lambda w: word_code(w, moved)))


#: What :func:`text_figures` finds for each text.
FIGURES = ["digest binary", "characters long", "capitals long", "symbols long"]


def text_figures(texts: pa.Array) -> dict[str, pa.Array]:
    """Each text's SHA-256, code points, capitals A-Z and symbols ``#$%&*|``; a null text counts as empty."""
    data, offsets = utf8(texts)
    raw, ends = data.tobytes(), offsets.tolist()

    def total(mask: np.ndarray) -> pa.Array:
        return pa.array(np.diff(np.append(0, np.cumsum(mask))[offsets]))

    return {
        "digest": pa.array([hashlib.sha256(raw[a:b]).digest() for a, b in zip(ends, ends[1:], strict=False)], pa.binary()),
        "characters": total((data & 0xC0) != 0x80),
        "capitals": total((data >= ord("A")) & (data <= ord("Z"))),
        "symbols": total(np.isin(data, np.frombuffer(SYMBOLS, np.uint8))),
    }


def word_counts(matrix: DataFrame) -> DataFrame:
    """The documents of a term matrix with ``n_words``, the sum of their cells, and ``n_distinct``, their number."""
    row = matrix.schema["rows"].dataType.elementType.simpleString()

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, starts, counts in zip(*batch.columns, strict=True):
                starts = starts.values.to_numpy()
                total = np.append(0, np.cumsum(counts.values.to_numpy(), dtype=np.int64))[starts]
                figures = [rows.values, pa.array(np.diff(total)), pa.array(np.diff(starts).astype(np.int64))]
                yield pa.RecordBatch.from_arrays(figures, ["row", "n_words", "n_distinct"])

    cells = matrix.select("rows", "starts", "counts")
    counted = cells.mapInArrow(sums, f"row {row}, n_words long, n_distinct long")
    return counted.select("row.*", "n_words", "n_distinct")


def failed_filters(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Documents counted by ``part``, by the bits of the filters that they fail, and by their labels.

    Texts fail A under 200 words, B with under half of their words distinct, C
    with over 3% of capitals A-Z, D with one of ``#$%&*|``, and E where a
    smaller ``doc_id`` has the same text. Null texts count as empty and null
    parts as the empty string; a null ``doc_id`` comes after all others. Returns
    ``part``, ``fails``, ``n``, ``good`` (label quality 1) and ``toxic``.
    """
    named = docs.select("doc_id", "text", F.coalesce(part, F.lit("")).alias("part"))
    counted = word_counts(term_matrix(named, "text", ["doc_id", "part"]))
    failures = {
        "A": F.col("n_words") < 200,
        "B": 100 * F.col("n_distinct") < 50 * F.col("n_words"),
        "C": 100 * F.col("capitals") > 3 * F.col("characters"),
        "D": F.col("symbols") > 0,
    }
    bits = [F.when(failed, FILTERS[letter]).otherwise(0) for letter, failed in failures.items()]
    same = (
        counted.withColumn("fails", sum(bits, F.lit(0)))
        .groupBy("doc_id", "part", "digest", "fails")
        .agg(F.count("*").alias("n"))
    )
    known = labels.filter("doc_id is not null").groupBy("doc_id").agg(
        *(F.coalesce(F.max((F.col(k) == 1).cast("int")), F.lit(0)).alias(k) for k in ("quality", "toxic"))
    )
    # Documents without an id have no label; the digest keeps them from meeting in one task.
    salt = F.when(F.col("doc_id").isNull(), F.xxhash64("digest"))
    left, right = same.withColumn("salt", salt).alias("d"), known.withColumn("salt", F.lit(None).cast("long")).alias("k")
    alike = F.col("d.doc_id").eqNullSafe(F.col("k.doc_id")) & F.col("d.salt").eqNullSafe(F.col("k.salt"))
    labelled = left.join(right, alike, "left").select(
        "d.doc_id", "part", "digest", "fails", "n", *(F.coalesce(k, F.lit(0)).alias(k) for k in ("quality", "toxic"))
    )
    return _repeats_marked(labelled).groupBy("part", "fails").agg(
        F.sum("n").alias("n"),
        F.sum(F.col("n") * F.col("quality")).alias("good"),
        F.sum(F.col("n") * F.col("toxic")).alias("toxic"),
    )


def _repeats_marked(labelled: DataFrame) -> DataFrame:
    """Counts of equal texts, those behind the smallest id with the bit of the filter for repeated texts.

    Copies are counted before they are shuffled, so a text with any number of
    copies brings a few rows: one per part and combination of labels.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "n"))
    texts = labelled.groupBy("digest", "part", "fails", "quality", "toxic").agg(F.sum("n").alias("n"), first.alias("first"))
    texts = texts.withColumn("lowest", F.min("first").over(Window.partitionBy("digest")))
    kept = F.when(F.col("first.doc_id").eqNullSafe(F.col("lowest.doc_id")), F.col("first.n")).otherwise(0)
    split = F.array(
        F.struct("fails", kept.alias("n")),
        F.struct((F.col("fails") + FILTERS["E"]).alias("fails"), (F.col("n") - kept).alias("n")),
    )
    parts = ["part", "quality", "toxic"]
    return texts.select(*parts, F.explode(split).alias("s")).select(*parts, "s.*").filter("n > 0")


def order_effects(failed: DataFrame) -> DataFrame:
    """What every filter does at every place of all orders, from the counts of :func:`failed_filters`.

    Returns per part, order and step: documents ``kept`` after it, ``removed``
    by it, ``redundant`` (it would remove them, an earlier one did),
    ``unique_fails`` (they fail it alone), ``good_lost``, ``toxic_lost``, and
    ``shapley``, its removals summed over all orders.
    """
    steps = [
        ("".join(order), k + 1, FILTERS[letter], sum(FILTERS[f] for f in order[:k]))
        for order in permutations(FILTERS)
        for k, letter in enumerate(order)
    ]
    spark = failed.sparkSession
    # 600 rows, whatever the corpus.
    table = F.broadcast(spark.createDataFrame(steps, "filter_order string, step int, bit int, earlier int"))
    fails = F.col("fails")
    before, now = fails.bitwiseAND(F.col("earlier")) != 0, fails.bitwiseAND(F.col("bit")) != 0

    def total(of: str, where: Column) -> Column:
        return F.sum(F.when(where, F.col(of)).otherwise(0)).cast("long")

    counts = (
        failed.crossJoin(table)
        .groupBy("part", "filter_order", "step", "bit")
        .agg(
            total("n", ~before & ~now).alias("kept"),
            total("n", ~before & now).alias("removed"),
            total("n", before & now).alias("redundant"),
            total("n", fails == F.col("bit")).alias("unique_fails"),
            total("good", ~before & now).alias("good_lost"),
            total("toxic", ~before & now).alias("toxic_lost"),
        )
    )
    return counts.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "bit"))).drop("bit")


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The interaction of the five filters on all documents, per language."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    return order_effects(failed_filters(docs, read_table(spark, folder, "labels")))
