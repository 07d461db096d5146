"""One entry point per corpus operator: read the tables under a folder, apply
the operator to all rows, and return its result in digest form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm import (
    bpe, classlm, collocations, embeddings, licenses, minhash, packing, pages, quality, sharding, tokenfiles,
    toxicity)
from stockpulse.llm.tables import documents
from stockpulse.llm.tokens import UNITS_WITHOUT_BLANKS, encoded, tokenizer_file


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return minhash.near_duplicates(documents(spark, folder), shingle_words=4, percent=80)


def byte_pair_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of every text's ids and of what they decode to."""
    ranks = tokenizer_file(tokenizers, "byte_bpe_multi_50k.tiktoken")
    decoded = bpe.round_trip(documents(spark, folder), ranks)
    return decoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def token_file_offsets(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's place in the corpus' token files, read back from them."""
    manifest = tokenfiles.write_corpus(documents(spark, folder),
                                       tokenizer_file(tokenizers, "byte_bpe_50k.json"), end_id=2)
    return tokenfiles.read_corpus(manifest).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.98."""
    return embeddings.near_duplicates(documents(spark, folder, "embeddings"), cosine=0.98)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return pages.page_texts(documents(spark, folder, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def held_out(parts: int):
    """Whether a document stays out of training: one in ``parts``, by the checksum of its doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 0, F.lit(False))


def class_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every text's probability by a class model that has not seen one document in ten."""
    return classlm.score_texts(documents(spark, folder), held_out(10))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity by a model that has not seen one label in five."""
    docs, labels = documents(spark, folder), documents(spark, folder, "labels")
    model = toxicity.train(docs, labels.where(~held_out(5)))
    return toxicity.scored(docs, model).select(
        "doc_id", held_out(5).alias("held_out"), "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Shards of near-equal bytes over all documents."""
    placed = sharding.shard_documents(documents(spark, folder), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, one row per piece."""
    ids = encoded(documents(spark, folder), tokenizer_file(tokenizers, "word_bpe_49k.json"),
                  UNITS_WITHOUT_BLANKS, end_id=1)
    pieces = packing.cut(ids).select("doc_id", "piece", "start", "length",
                                     F.crc32("ids").alias("ids_crc32"))
    return packing.pack(pieces)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics and the compression verdict of every document."""
    return quality.quality_report(documents(spark, folder))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document, and where the three most common licences are named."""
    def labels(notices):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")

    named = F.filter("notices", lambda n: n["phrase"].isin("mit license", "apache license", "general public license"))
    found = licenses.scan_licenses(documents(spark, folder)).withColumn("named", named)
    return found.select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"),
        F.array_min("named.first_word").cast("long").alias("first_word"),
        F.array_max("named.first_word").cast("long").alias("last_word"),
        labels(F.col("named")).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max("notices.coverage"), F.lit(0.0)).alias("score"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words occur apart least."""
    top = collocations.top_collocations(collocations.collocations(documents(spark, folder)), 2000)
    return top.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
