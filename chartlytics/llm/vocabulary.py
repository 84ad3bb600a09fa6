"""Word lists of text shards, and codes for their words that hold for the whole corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlytics.llm.texts import saved

#: Text bytes of a shard: larger shards repeat fewer words between them.
SHARD_BYTES = 1 << 23


def local_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Each text's word count, the place of every word in the list of distinct words, and that list.

    Words are split at ASCII white space. Null texts have no words.
    """
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts.fill_null("")))
    every = split.values.slice(split.offsets[0].as_py(), split.offsets[-1].as_py() - split.offsets[0].as_py())
    lengths = np.diff(split.offsets.to_numpy())
    # A text without words is split into one empty string.
    filled = pc.not_equal(every, "")
    empty = np.flatnonzero(~filled.to_numpy(zero_copy_only=False))
    if len(empty):
        every = every.filter(filled)
        lengths[np.searchsorted(np.cumsum(lengths), empty, "right")] = 0
    coded = every.dictionary_encode()
    return lengths.astype(np.int64), coded.indices.to_numpy(zero_copy_only=False), coded.dictionary


def numbered(df: DataFrame, column: str, job: str) -> DataFrame:
    """``df``, written to the shared folder, with its rows numbered from 0 without gaps in ``column``."""
    placed = saved(df.withColumn(column, F.monotonically_increasing_id()), job)
    # These ids hold the partition above bit 33 and the row within it below.
    partition = F.shiftright(column, 33)
    sizes = placed.groupBy(partition.alias("_partition")).agg(F.count("*").alias("_rows"))
    before = Window.orderBy("_partition").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_partition", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return (
        placed.join(F.broadcast(offsets), partition == F.col("_partition"))
        .withColumn(column, F.col("_offset") + F.col(column).bitwiseAND(F.lit((1 << 33) - 1)))
        .drop("_partition", "_offset")
    )


def word_code(word: Column, moved: list[list[int]], bits: int = 64) -> Column:
    """A word's code: its hash, or a further hash for each list of ``moved`` that has the code before."""
    # A number in front seeds the hash of the word; behind it, words that share a hash would go on doing so.
    code = F.shiftright(F.xxhash64(word), 64 - bits)
    for k, codes in enumerate(moved):
        code = F.when(code.isin(codes), F.shiftright(F.xxhash64(F.lit(k), word), 64 - bits)).otherwise(code)
    return code


def checked_codes(shards: DataFrame, bits: int = 64) -> list[list[int]]:
    """What :func:`word_code` needs to give every distinct word in the lists ``words`` a code of its own.

    Words are gathered by code and told apart by a second hash. Codes that
    several words share come back and those words are hashed anew, until no
    code is shared. Among n words about n^2 / 2^65 pairs share one: less than
    one pair up to six billion words, so the lists stay tiny.
    """
    moved: list[list[int]] = []
    while True:
        word = F.col("word")
        words = shards.select(F.explode("words").alias("word"))
        codes = words.select(word_code(word, moved, bits).alias("code"), F.xxhash64(F.lit("other"), word).alias("other"))
        shared = codes.groupBy("code").agg(F.min("other").alias("a"), F.max("other").alias("b")).filter("a <> b")
        found = [r.code for r in shared.select("code").collect()]
        if not found:
            return moved
        moved.append(found)
