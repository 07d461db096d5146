"""From raw documents to packed training sequences.

Each stage gets what the stage before it kept and returns documents with all
their columns; the last returns the packed pieces.  Between stages the rows
are written to the shared work folder and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm import minhash, packing, quality, toxicity
from stockpulse.llm.tables import documents, stored
from stockpulse.llm.tokens import UNITS_WITHOUT_BLANKS, encoded, tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model trained on the labelled ones does not call toxic."""
    return toxicity.civil_documents(docs, toxicity.train(docs, documents(spark, folder, "labels")))


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are long enough and neither repetitive nor noise."""
    return quality.good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies; rows without a doc_id stay.

    A doc_id can come with several texts, so rows are told apart by both.
    """
    named = docs.where("doc_id is not null").withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = minhash.near_duplicates(named.select(F.col("_row").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("_row"), "component_id").distinct()
    first = named.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(
        F.min(F.struct("doc_id", "_row")).alias("first")).select("first.*")
    one_each = named.join(first, ["doc_id", "_row"], "left_semi").dropDuplicates(["doc_id", "_row"]).drop("_row")
    return one_each.unionByName(docs.where(F.col("doc_id").isNull()))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents with their places in sequences of 4096 tokens."""
    ids = encoded(docs, tokenizer_file(None, "word_bpe_49k.json"), UNITS_WITHOUT_BLANKS, end_id=1)
    pieces = packing.cut(ids).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(pieces)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents under ``folder``."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
