"""From raw documents to packed training windows, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written and read again before the next stage. All but the last return the
columns of ``documents``. Null texts count as empty in every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlytics.llm import factors, lines, packing, quality, simhash
from chartlytics.llm.texts import read_table, saved

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def as_documents(docs: DataFrame) -> DataFrame:
    """The columns of ``documents``, with ``n_chars`` counted on the current text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality.judge(quality.text_counts(docs.select(*COLUMNS))).filter("kept").select(*COLUMNS)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the lines that ten documents or more share."""
    return as_documents(lines.drop_common_lines(docs.select(*COLUMNS), min_docs=10))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates.

    Rows are told apart by id and text, so one of each group stays also where
    ids are null or shared. Null ids count as larger than others.
    """
    keyed = docs.withColumn("_text", F.xxhash64("text"))
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_text")
    groups = simhash.near_duplicates(keyed.withColumn("_row", row), shingle=4, most=4, id_col="_row")
    firsts = groups.select("component_id.*").distinct()
    same = keyed["doc_id"].eqNullSafe(firsts["doc_id"]) & (keyed["_text"] == firsts["_text"])
    return keyed.join(firsts, same, "left_semi").dropDuplicates(["doc_id", "_text"]).select(*COLUMNS)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop runs of twenty words or more that also occur earlier."""
    return as_documents(factors.drop_repeats(docs.select(*COLUMNS), width=20))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents into pieces and pack them into windows of 2048 tokens."""
    return packing.packed_pieces(docs, packing.tokenizer_file(), end_id=1, capacity=2048)


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_shared_lines),
    ("near dedup", keep_one_of_each_group),
    ("substring dedup", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
