"""De-duplication of repeated deliveries and current state of change extracts.

Both are single aggregations keyed by the entity id, so Spark combines rows
map-side before the shuffle and no group is ever materialised in one task:
a hot item or customer does not matter because the grouping key is the
transaction or work-order id, which is spread evenly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_copies(df: DataFrame, keys: Sequence[str] = ("transaction_id",)) -> DataFrame:
    """Keep one row per key when rows equal in ``keys`` are exact copies.

    Filter before calling this where possible: copies are identical, so a
    filter keeps both or neither, and the shuffle then carries fewer rows.
    """
    return df.dropDuplicates(list(keys))


def latest_versions(df: DataFrame, key: str = "work_order_id",
                    version: str = "modified_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Implemented as ``max(struct(version, ...))`` per key, an aggregate with a
    map-side partial step; rows equal in (key, version) are copies, so the
    tie between them is harmless.  Rows with a NULL version lose to any dated
    version of the same key.
    """
    others = [c for c in df.columns if c not in (key, version)]
    packed = F.struct(F.col(version).alias(version), *[F.col(c) for c in others])
    latest = df.groupBy(key).agg(F.max(packed).alias("_v"))
    return latest.select(key, *[F.col(f"_v.{c}").alias(c) for c in others],
                         F.col(f"_v.{version}").alias(version)).select(*df.columns)
