"""JSON outputs: report records and report documents.

``write_json_records`` writes a report as JSON lines that keep every field
(NULL as ``null``), decimals without loss and times as ISO-8601 text.  An
ordered report is range-partitioned by its sort, so part files in name order
hold the rows in report order.

``write_json_document`` writes one JSON object - sections of rows plus a
generation timestamp - as text lines.  Each row becomes one line ending in a
comma except the last of its section; header and footer lines open and close
the object and its arrays.  All lines are sorted by (section, position) and
written as text, so the part files concatenated in name order are the
document, and no section is ever gathered into a single task.  Row positions
come from the distributed ``global_rank``.  The write is one Spark job: it
either commits as a whole or leaves no document.

``json_envelope`` builds the same document as a single string in one row, for
bounded reports that are returned rather than written.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockpulse.operators.ranking import global_rank

JSON_OPTIONS = {"ignoreNullFields": "false"}
# Records keep times to the microsecond.
RECORD_OPTIONS = JSON_OPTIONS | {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def iso_utc(ts: dt.datetime) -> str:
    """UTC ISO-8601 text with milliseconds and a trailing Z."""
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return ts.strftime("%Y-%m-%dT%H:%M:%S.") + f"{ts.microsecond // 1000:03d}Z"


def write_json_records(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON lines keeping NULL fields and row order."""
    df.write.mode("errorifexists").options(**RECORD_OPTIONS).json(path)


def read_json_records(spark: SparkSession, path: str, schema) -> DataFrame:
    """The written rows in the order they were written.

    Spark reads large files first and may cut them, so the rows are sorted by
    file name, place of the piece in its file, and place of the row in the piece.
    """
    rows = spark.read.schema(schema).options(**RECORD_OPTIONS).json(path)
    return (rows.select("*", F.col("_metadata.file_path").alias("_file"),
                        F.col("_metadata.file_block_start").alias("_block"),
                        F.monotonically_increasing_id().alias("_row"))
            .orderBy("_file", "_block", "_row").drop("_file", "_block", "_row"))


# Sections of up to this many rows are numbered in one task.  Both ways give
# the same positions.
ONE_TASK_ROWS = 10_000


@dataclass
class Section:
    """One named part of a document.

    ``order`` is the report's sort (it must end with a unique key so that the
    positions are total); ``as_object`` writes a one-row section as an
    object instead of an array; ``columns`` limits the written fields (by
    default all columns of ``rows``).
    """

    name: str
    rows: DataFrame
    order: Sequence[Column] = field(default_factory=list)
    as_object: bool = False
    columns: Sequence[str] | None = None


def _row_json(columns: Sequence[str]) -> Column:
    return F.to_json(F.struct(*[F.col(c) for c in columns]), JSON_OPTIONS)


def section_counts(sections: Sequence[Section]) -> list[int]:
    """Row counts of all sections, computed in one Spark action."""
    parts = [s.rows.agg(F.count(F.lit(1)).alias("n")).select(F.lit(i).alias("i"), "n")
             for i, s in enumerate(sections)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    got = {r.i: r.n for r in out.collect()}
    return [got[i] for i in range(len(sections))]


def document_lines(spark: SparkSession, sections: Sequence[Section],
                   generated_at: dt.datetime, counts: Sequence[int]) -> DataFrame:
    """Lines ``(sec, pos, line)`` whose concatenation in order is the document.

    ``counts`` are the sections' row counts.  Sections of up to
    ``ONE_TASK_ROWS`` rows are numbered in one small window, longer ones by
    the distributed rank.
    """
    head = [(0, 0, "{" + json.dumps("timestamp") + ":" + json.dumps(iso_utc(generated_at)))]
    parts = []
    for i, (s, count) in enumerate(zip(sections, counts), start=1):
        opener = "," + json.dumps(s.name) + ":"
        order = list(s.order) or [F.col(c) for c in s.rows.columns]
        if count <= ONE_TASK_ROWS:
            ranked = s.rows.withColumn("_pos", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
        else:
            ranked = global_rank(s.rows.withColumn("_one", F.lit(1).cast("bigint")), order,
                                 "_one", "_pos", "_running")
        parts.append(ranked.select(
            F.lit(i).alias("sec"), F.col("_pos").alias("pos"),
            F.concat(_row_json(s.columns or s.rows.columns),
                     F.when(F.col("_pos") < count, F.lit(",")).otherwise(F.lit(""))).alias("line")))
        if s.as_object:
            # An object section with no row is written as null.
            head.append((i, 0, opener + ("" if count else "null")))
        else:
            head += [(i, 0, opener + "["), (i, 1 << 62, "]")]
    head.append((len(sections) + 1, 0, "}"))
    out = spark.createDataFrame(head, "sec int, pos bigint, line string")
    for p in parts:
        out = out.unionByName(p)
    return out


def write_json_document(spark: SparkSession, sections: Sequence[Section], path: str,
                        generated_at: dt.datetime, counts: Sequence[int] | None = None) -> None:
    """Write the sections and a generation time as one JSON document.

    ``counts`` are the sections' row counts when already known.
    """
    lines = document_lines(spark, sections, generated_at, counts or section_counts(sections))
    lines.orderBy("sec", "pos").select("line").write.mode("errorifexists").text(path)


def document_rows(spark: SparkSession, path: str) -> int:
    """Rows of a written document whose sections are arrays: every row is a
    line that opens an object, and so is the document's first line."""
    return spark.read.text(path).where(F.col("value").startswith("{")).count() - 1


def section_rows(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Every section of a written document with the row objects found in it.

    Only the lines that open a section, one each, come to the driver.
    """
    lines = spark.read.text(path).select("value", F.struct(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line")).alias("at"))
    openers = lines.where(F.col("value").startswith(',"')).orderBy("at").collect()
    section = F.lit(0)
    for o in openers:
        starts = F.struct(F.lit(o["at"].file).alias("file"), F.lit(o["at"].block).cast("long").alias("block"),
                          F.lit(o["at"].line).cast("long").alias("line"))
        section = section + (F.col("at") >= starts).cast("int")
    rows = lines.where(F.col("value").startswith("{")).groupBy(section.alias("section")).count()
    found = {r.section: r["count"] for r in rows.collect()}
    return [(json.JSONDecoder().raw_decode(o["value"], 1)[0], found.get(i, 0))
            for i, o in enumerate(openers, start=1)]


def json_envelope(spark: SparkSession, sections: Sequence[Section],
                  generated_at: dt.datetime) -> DataFrame:
    """One row ``(document, section_count)`` for bounded sections."""
    lines = document_lines(spark, sections, generated_at, section_counts(sections))
    doc = lines.agg(F.array_sort(F.collect_list(F.struct("sec", "pos", "line"))).alias("_l"))
    return doc.select(F.array_join(F.col("_l.line"), "").alias("document"),
                      F.lit(len(sections)).alias("section_count"))
