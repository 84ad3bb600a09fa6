"""Phrases whose words belong together, mined per language with exact counts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlytics.llm import quotient
from chartlytics.llm.texts import read_table, saved, slices, utf8
from chartlytics.llm.vocabulary import local_words, numbered

#: Text bytes of a shard.
SHARD_BYTES = 1 << 22
#: Words of the longest phrase.
LONGEST = 4
#: Words of the corpus to each range of counters that one task merges.
RANGE_WORDS = 1 << 21
BREAK, SPACE = ord("\n"), ord(" ")


def _letters() -> np.ndarray:
    """Every byte as phrases see it: A-Z in lower case, marks and line ends as breaks, tabs as spaces."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    table[[*b".,;:!?\n\v\f\r"]] = BREAK
    table[ord("\t")] = SPACE
    return table


def word_shards(docs: DataFrame, text_col: str, by: str) -> DataFrame:
    """``docs`` as numbered shards of word numbers.

    ``entries`` lists the distinct words of a shard with their group and count,
    ``codes`` the entries (from 1, as 32-bit numbers) of all its words in a row,
    with a 0 between pieces of text, and ``totals`` the words of each group.
    """
    table = _letters()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SHARD_BYTES):
            data, offsets = utf8(part.column("text"))
            data = table[data]
            kind = pa.large_string()
            texts = pa.Array.from_buffers(kind, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
            lengths, places, words = local_words(texts)
            filled = (data != BREAK) & (data != SPACE)
            begins = filled & np.append(True, ~filled[:-1])[: len(filled)]
            heads = offsets[:-1][offsets[:-1] < len(data)]
            begins[heads] = filled[heads]
            piece = np.searchsorted(np.flatnonzero(data == BREAK), np.flatnonzero(begins))
            document = np.repeat(np.arange(len(lengths)), lengths)
            breaks = np.append(False, (piece[1:] != piece[:-1]) | (document[1:] != document[:-1]))[: len(piece)]
            groups = part.column("by").dictionary_encode()
            group = groups.indices.to_numpy(zero_copy_only=False).astype(np.int64)
            entries, own, counts = np.unique(group[document] << 32 | places, return_inverse=True, return_counts=True)
            codes = np.zeros(len(own) + int(breaks.sum()), np.uint32)
            codes[np.arange(len(own)) + np.cumsum(breaks)] = own + 1
            listed = [groups.dictionary.take(entries >> 32), words.take(entries & 0xFFFFFFFF).cast(pa.string()), pa.array(counts)]
            totals = np.bincount(group, lengths, len(groups.dictionary)).astype(np.int64)
            one = {
                "entries": pa.StructArray.from_arrays(listed, ["by", "word", "n"]),
                "totals": pa.StructArray.from_arrays([groups.dictionary, pa.array(totals)], ["by", "n"]),
            }
            lists = {k: pa.ListArray.from_arrays([0, len(v)], v) for k, v in one.items()}
            yield pa.RecordBatch.from_pydict({"codes": pa.array([codes.tobytes()], pa.binary())} | lists)

    texts = docs.select(F.col(text_col).alias("text"), F.col(by).alias("by"))
    schema = "codes binary, entries array<struct<by: string, word: string, n: long>>, totals array<struct<by: string, n: long>>"
    return numbered(texts.mapInArrow(shards, schema), "shard", "word-shards")


def phrase_counts(shards: DataFrame, dictionary: DataFrame, least: int) -> DataFrame:
    """All runs of two to four words that occur ``least`` times or more: ``words`` (their numbers) and ``a``.

    ``dictionary`` numbers the words that are frequent enough themselves; runs
    with others cannot be. Each shard counts its runs in quotient filters, one
    for every range of keys, and each range is merged on its own, so a frequent
    phrase brings one counter per shard.
    """
    size = shards.select(F.explode("totals").alias("t")).agg(F.sum("t.n").alias("n")).first().n or 0
    ranges = max(0, (size // RANGE_WORDS).bit_length())
    bits = max((dictionary.count() + 1).bit_length(), ranges + quotient.RUN_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for codes, known in zip(*batch.columns, strict=True):
                local = np.frombuffer(codes.as_buffer(), np.uint32)
                numbers = np.zeros(int(local.max(initial=0)) + 1, np.uint32)
                places, ids = known.values.flatten()
                numbers[places.to_numpy() + 1] = ids.to_numpy() + 1
                words = numbers[local]
                for width in range(2, LONGEST + 1):
                    runs = np.lib.stride_tricks.sliding_window_view(words, width) if len(words) >= width else words[:0].reshape(0, width)
                    found = quotient.filters(runs[runs.all(axis=1)], bits, ranges)
                    if found:
                        at, data = zip(*found, strict=True)
                        columns = [pa.array([width] * len(at), pa.int32()), pa.array(at, pa.int64()), pa.array(data, pa.binary())]
                        yield pa.RecordBatch.from_arrays(columns, ["width", "range", "counters"])

    def merge(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        width, at = (k.as_py() for k in key)
        words, counts = quotient.merged(table["counters"].to_pylist(), at, bits, width, ranges)
        often = counts >= least
        numbers = pa.array(words[often].astype(np.int64).ravel() - 1)
        lists = pa.ListArray.from_arrays(np.arange(often.sum() + 1, dtype=np.int32) * width, numbers)
        return pa.table({"words": lists, "a": counts[often]})

    entries = shards.select("shard", F.posexplode("entries").alias("place", "entry")).select("shard", "place", "entry.by", "entry.word")
    known = (
        entries.join(dictionary.select("by", "word", "id"), ["by", "word"])
        .groupBy("shard")
        .agg(F.collect_list(F.struct("place", "id")).alias("known"))
    )
    filters = shards.select("shard", "codes").join(known, "shard").select("codes", "known")
    return (
        filters.mapInArrow(count, "width int, range long, counters binary")
        .groupBy("width", "range")
        .applyInArrow(merge, "words array<long>, a long")
    )


def collocations(docs: DataFrame, text_col: str, by: str, least: int = 30, most_covered: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words for every value of ``by``.

    Words are split at spaces and tabs, phrases end at ``.,;:!?`` and line ends,
    and A-Z count as lower case. A phrase that occurs ``a`` times, ``least`` or
    more, is cut in two parts that occur ``l`` and ``r`` times; its ``score`` is
    2,000,000 a / (l + r), rounded down, at the cut where that is lowest, the
    first of equal ones. Phrases go that a longer one covers in ``most_covered``
    percent of their places. ``n`` counts all words of the group. Null texts
    have no words, repeated rows count each, and an empty table gives no rows.
    """
    shards = word_shards(docs, text_col, by)
    entries = shards.select(F.explode("entries").alias("e")).select("e.*")
    frequent = entries.groupBy("by", "word").agg(F.sum("n").alias("f")).filter(F.col("f") >= least)
    dictionary = numbered(frequent, "id", "frequent-words")
    phrases = saved(phrase_counts(shards, dictionary, least), "phrases")

    counts = phrases.unionByName(dictionary.select(F.array("id").alias("words"), F.col("f").alias("a")))
    cuts = phrases.select("words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "*", F.slice("words", 1, F.col("k")).alias("left"), F.slice("words", F.col("k") + 1, F.size("words")).alias("right")
    )
    lefts, rights = (counts.select(F.col("words").alias(side), F.col("a").alias(side[0])) for side in ("left", "right"))
    # Decimals, as the product can pass 64 bits.
    score = F.expr("cast(2000000 * cast(a as decimal(20, 0)) div cast(l + r as decimal(20, 0)) as long)")
    scored = (
        cuts.join(lefts, "left")
        .join(rights, "right")
        .groupBy("words", "a")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )
    inner = F.expr(
        "flatten(transform(sequence(2, size(words) - 1), m -> transform(sequence(1, size(words) - m + 1), s -> slice(words, s, m))))"
    )
    longer = (
        phrases.filter(F.size("words") > 2)
        .select(F.explode(inner).alias("words"), F.col("a").alias("longer"))
        .groupBy("words")
        .agg(F.max("longer").alias("longer"))
    )
    left = scored.join(longer, "words", "left").filter("longer is null or 100 * longer < %d * a" % most_covered)
    spelt = (
        left.select("*", F.posexplode("words").alias("place", "id"))
        .join(dictionary.select("id", "by", "word"), "id")
        .groupBy("words", "a", "cut", "by")
        .agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("spelt"))
        .withColumn("phrase", F.array_join(F.transform("spelt", lambda w: w["word"]), " "))
    )
    order = Window.partitionBy("by").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    totals = shards.select(F.explode("totals").alias("t")).groupBy("t.by").agg(F.sum("t.n").alias("n"))
    return (
        spelt.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= top)
        .join(totals, "by")
        .select(F.col("by").alias(by), F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations of all documents, per language."""
    docs = read_table(spark, folder, "documents").select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    return collocations(docs, "text", "lang")
