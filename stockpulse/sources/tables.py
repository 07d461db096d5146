"""Checked loading of the source tables.

``load_table`` reads one extract, verifies it against its declared schema and
returns only the declared columns with the declared types.  A missing column,
or a column whose stored type cannot be widened to the declared one without
loss, fails the load before any data is read.  Extra columns are ignored,
which also lets the Parquet scan skip them.

``SourceTables`` is a lazy mapping from table name to DataFrame, so a report
only touches the files it needs.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpulse.sources.files import modified
from stockpulse.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A source file lacks a declared column or stores it with a bad type."""


def _compatible(stored: T.DataType, declared: T.DataType) -> bool:
    if stored == declared:
        return True
    if isinstance(declared, T.LongType):
        return isinstance(stored, (T.IntegerType, T.ShortType, T.ByteType))
    if isinstance(declared, T.IntegerType):
        return isinstance(stored, (T.ShortType, T.ByteType))
    if isinstance(declared, T.DecimalType):
        if isinstance(stored, T.DecimalType):
            return (stored.scale <= declared.scale
                    and stored.precision - stored.scale <= declared.precision - declared.scale)
        return isinstance(stored, (T.IntegerType, T.ShortType, T.ByteType))
    if isinstance(declared, T.TimestampNTZType):
        return isinstance(stored, T.TimestampType)
    return False


def check_schema(name: str, stored: T.StructType,
                 declared: T.StructType | None = None) -> None:
    """Raise ``SchemaMismatch`` listing every missing or mistyped column."""
    declared = declared or SCHEMAS[name]
    have = {f.name.lower(): f.dataType for f in stored.fields}
    problems = []
    for f in declared.fields:
        t = have.get(f.name.lower())
        if t is None:
            problems.append(f"missing column {f.name}")
        elif not _compatible(t, f.dataType):
            problems.append(f"column {f.name} is {t.simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def conform(df: DataFrame, name: str, column_map: Mapping[str, str] | None = None) -> DataFrame:
    """Check ``df`` against the declared schema and project to it.

    ``column_map`` renames source columns to declared names first, for
    sources that name them differently (``{"ItemPK": "item_id", ...}``).
    """
    if column_map:
        df = df.withColumnsRenamed(dict(column_map))
    check_schema(name, df.schema)
    declared = SCHEMAS[name]
    stored = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    for f in declared.fields:
        src = stored[f.name.lower()]
        c = F.col(src.name)
        if src.dataType != f.dataType:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


# Files already checked in this process, by path, modification time and
# table name: a replaced file is checked again.
_CHECKED: dict[tuple[str, int, str], bool] = {}


def _stores_declared_schema(stored: T.StructType, declared: T.StructType) -> bool:
    have = {f.name: f.dataType for f in stored.fields}
    return all(have.get(f.name) == f.dataType for f in declared.fields)


def load_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``{base}/{name}.parquet`` checked against the declared schema.

    The file's own schema is read and checked once per version of the file.  When it
    already stores every declared column with the declared type, the table is
    read with the declared schema directly (no footer inference, and only
    the declared columns); otherwise it is read as stored and cast.
    """
    path = table_path(base, name)
    key = (path, modified(spark, path), name)
    if key not in _CHECKED:
        stored = spark.read.parquet(path).schema
        check_schema(name, stored)
        _CHECKED[key] = _stores_declared_schema(stored, SCHEMAS[name])
    if _CHECKED[key]:
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    return conform(spark.read.parquet(path), name)


class SourceTables(Mapping[str, DataFrame]):
    """Lazily loaded, schema-checked source tables under one folder.

    Extra DataFrames (for example from JDBC or built in a test) can be passed
    in ``frames``; they are checked and projected the same way, after
    renaming their columns by ``column_maps[table]`` where one is given.
    """

    def __init__(self, spark: SparkSession, base: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None,
                 column_maps: Mapping[str, Mapping[str, str]] | None = None):
        self.spark = spark
        self.base = base
        self._frames: dict[str, DataFrame] = {}
        maps = column_maps or {}
        for k, v in (frames or {}).items():
            self._frames[k] = conform(v, k, maps.get(k))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(name)
        if name not in self._frames:
            if self.base is None:
                raise KeyError(f"table {name} was not supplied")
            self._frames[name] = load_table(self.spark, self.base, name)
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)
