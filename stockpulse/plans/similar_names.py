"""Customer names that differ by a typing error or two.

If ``k`` edits turn one name into another, both become the same text when at
most ``k`` characters are left out of each.  Names are therefore matched on
what remains of them after every such choice.  Unlike shared words or word
parts, such a remainder is common to few names, however many firms are called
"industries llc".

The choices grow with a power of the length, so long names are matched on
pieces instead: of any ``k + 1`` pieces of a name one stands unchanged in the
other, at most ``k`` characters away, and pieces of long names are rare enough.
Either way no pair is missed, and the edit distance decides about each that
meets.

A name of 25 characters leaves some 300 remainders, far more data than the
names themselves.  They travel as two numbers each, are made in as many tasks
as a shuffle has partitions, and meet in a sort-merge join: the planner takes
them for as small as the table of customers and would copy them all to every
machine.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.plans.customers import normalized_name_udf
from stockpulse.session import checkpoint_root

Tables = Mapping[str, DataFrame]

# Names above this length are matched on pieces.
LONG_NAME = 60


def _remainders(names: DataFrame, max_edits: int) -> DataFrame:
    """(id, rest): each name with up to ``max_edits`` characters left out."""
    left = names.select("id", F.col("name").alias("rest"), F.lit(1).alias("at"))
    for _ in range(max_edits):
        # From left to right, so that no choice comes twice; the place after the last character leaves all of them.
        left = left.withColumn("at", F.explode(F.sequence("at", F.char_length("rest") + 1))).select(
            "id", F.concat(F.substring("rest", 1, F.col("at") - 1),
                           F.substring("rest", F.col("at") + 1, F.char_length("rest"))).alias("rest"), "at")
    return left.select("id", F.xxhash64("rest").alias("rest"))


def _piece_start(length: Column, pieces: int, piece: Column) -> Column:
    """Where a piece of a name of that length begins, from 0; pieces are as equal as can be."""
    return F.floor(length * piece / pieces).cast("int")


def _pieces(names: DataFrame, max_edits: int) -> DataFrame:
    """(id_a, length, piece, part): the ``max_edits + 1`` pieces of each name."""
    cut = names.withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(max_edits))))
    start = _piece_start(F.col("length"), max_edits + 1, F.col("piece"))
    end = _piece_start(F.col("length"), max_edits + 1, F.col("piece") + 1)
    return cut.select(F.col("id").alias("id_a"), "length", "piece",
                      F.substring("name", start + 1, end - start).alias("part"))


def _substrings(names: DataFrame, max_edits: int) -> DataFrame:
    """(id_b, length, piece, part): what each name holds where a piece of a name of ``length`` could be.

    ``length`` is never above the name's own: the longer name looks for the shorter.
    """
    near = (names.withColumnRenamed("length", "own")
            .withColumn("length", F.explode(F.sequence(F.col("own") - max_edits, F.col("own"))))
            .withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(max_edits))))
            .withColumn("shift", F.explode(F.sequence(F.lit(-max_edits), F.lit(max_edits)))))
    start = _piece_start(F.col("length"), max_edits + 1, F.col("piece"))
    size = _piece_start(F.col("length"), max_edits + 1, F.col("piece") + 1) - start
    at = start + F.col("shift")
    return near.where((at >= 0) & (at + size <= F.col("own"))).select(
        F.col("id").alias("id_b"), "length", "piece", F.substring("name", at + 1, size).alias("part"))


def similar_customer_names(t: Tables, max_edits: int = 2, max_share: float = 0.2,
                           long_name: int = LONG_NAME) -> DataFrame:
    """Pairs of customer names with 1 to ``max_edits`` edits, and how many customers have each.

    Edits are characters inserted, deleted or replaced; they may be at most
    ``max_share`` of the longer name.  Names count as in the report of
    duplicate customers: letter case, extra blanks and the way accents are
    composed don't matter, and customers without a name are left out.
    """
    names = (t["party"].select(normalized_name_udf("customer_name").alias("name")).where("name is not null")
             .groupBy("name").agg(F.count(F.lit(1)).alias("customers")))
    checkpoint_root(names.sparkSession)  # sets a folder where there is none
    names = names.withColumn("id", F.xxhash64("name")).checkpoint()
    # A name too short for one edit within the share, even in a longer partner, has none.
    texts = names.select("id", "name", F.char_length("name").alias("length")).where(
        (F.col("length") + max_edits) * F.lit(max_share) >= 1)
    tasks = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    short = _remainders(texts.where(F.col("length") <= long_name).repartition(tasks, "id"), max_edits)
    by_rest = short.withColumnRenamed("id", "id_a").hint("merge").join(short.withColumnRenamed("id", "id_b"), "rest")
    by_piece = _pieces(texts.where(F.col("length") > long_name - max_edits), max_edits).hint("merge").join(
        _substrings(texts.where(F.col("length") > long_name), max_edits), ["length", "piece", "part"])
    met = by_rest.where("id_a < id_b").select("id_a", "id_b").unionByName(
        by_piece.where("id_a <> id_b").select(F.least("id_a", "id_b").alias("id_a"),
                                              F.greatest("id_a", "id_b").alias("id_b"))).distinct()
    both = (met.join(names.toDF("one", "customers_one", "id_a"), "id_a")
            .join(names.toDF("other", "customers_other", "id_b"), "id_b"))
    longest = F.greatest(F.char_length("one"), F.char_length("other"))
    in_order = F.col("one") < F.col("other")
    return (both.withColumn("edits", F.levenshtein("one", "other", max_edits))
            .where((F.col("edits") >= 1) & (F.col("edits") <= longest * F.lit(max_share)))
            .select(F.least("one", "other").alias("name_a"), F.greatest("one", "other").alias("name_b"), "edits",
                    F.when(in_order, F.col("customers_one")).otherwise(F.col("customers_other")).alias("customers_a"),
                    F.when(in_order, F.col("customers_other")).otherwise(F.col("customers_one")).alias("customers_b")))
