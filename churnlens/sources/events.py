"""Reading the raw click-stream exports.

Event files are read by column name, never by position, so monthly exports
whose column order differs still line up. Times stay text here; parsing
and the dropping of bad times happen in :mod:`churnlens.operators.cleaning`.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions.arith import nan_to_null

REQUIRED_EVENT_COLUMNS = ("event_time", "event_type", "user_id")

# Declared types of the raw export columns, in export order.
RAW_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("category_code", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_session", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)


def require_event_columns(events: DataFrame) -> DataFrame:
    """Raise unless the event table has event_time, event_type and user_id."""
    missing = [c for c in REQUIRED_EVENT_COLUMNS if c not in events.columns]
    if missing:
        raise ValueError(f"event table lacks required column(s): {', '.join(missing)}")
    return events


def conform_events(events: DataFrame) -> DataFrame:
    """Project onto the declared export schema by name.

    Declared columns missing from the input become NULL; extra columns are
    dropped; every column is cast to its declared type and NaN prices become
    NULL.
    """
    require_event_columns(events)
    cols = []
    for field in RAW_EVENT_SCHEMA.fields:
        if field.name in events.columns:
            c = F.col(field.name).cast(field.dataType)
        else:
            c = F.lit(None).cast(field.dataType)
        if field.name == "price":
            c = nan_to_null(c)
        cols.append(c.alias(field.name))
    return events.select(*cols)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read an event table stored as Parquet, conformed to the export schema."""
    return conform_events(spark.read.parquet(path))


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one CSV file with a header; columns are cast by name to ``schema``."""
    df = spark.read.option("header", True).option("mode", "PERMISSIVE").csv(path)
    if schema is None:
        return df
    cols = [
        (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
    return df.select(*cols)


def _read_export(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """One CSV export as text columns plus ``source_file``, its file name.

    Fields may hold commas, doubled quotes, backslashes, line breaks and outer
    white space, all kept; an empty field is NULL. A file whose fields may hold
    line breaks can only be read by one task; without them, many share it.
    """
    df = (
        spark.read.option("header", True)
        .option("multiLine", line_breaks)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return df.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in df.columns if c != "source_file"]).withColumn(
        "source_file", F.lit(name)
    )


def union_event_files(spark: SparkSession, paths: Sequence[str], line_breaks: bool = True) -> DataFrame:
    """UNION ALL of monthly CSV exports, matched by column name.

    Each file is read on its own so that files with reordered columns line
    up; a column missing from one file is NULL for its rows; duplicates stay.
    ``source_file`` names each row's export. A missing file raises. Pass
    ``line_breaks=False`` for large exports without line breaks inside fields.
    """
    if not paths:
        raise ValueError("no event files given")
    frames = [_read_export(spark, p, line_breaks) for p in paths]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def read_event_exports(spark: SparkSession, paths: Sequence[str], line_breaks: bool = True) -> DataFrame:
    """Monthly CSV exports as one event table of the export schema.

    Raises when an export is missing or lacks a required column. Pass
    ``line_breaks=False`` for large exports without line breaks inside fields.
    """
    if not paths:
        raise ValueError("no event files given")
    return reduce(DataFrame.unionByName, [conform_events(_read_export(spark, p, line_breaks)) for p in paths])


def load_period_events(events: DataFrame, files: Iterable[str]) -> DataFrame:
    """Every event row exported in one of ``files``, each stored copy kept.

    Raises when a requested file contributed no rows or a required column is
    missing. The emptiness check is one small aggregation (one row per
    requested file), not a scan of row data on the driver.
    """
    files = list(files)
    if not files:
        raise ValueError("no export files requested")
    conformed = conform_events(events)
    period = conformed.filter(F.col("source_file").isin(files))
    present = {
        r["source_file"]
        for r in period.groupBy("source_file").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    absent = [f for f in files if f not in present]
    if absent:
        raise FileNotFoundError(f"requested export file(s) have no rows: {', '.join(absent)}")
    return period


def period_rows(events: DataFrame, files: Iterable[str]) -> DataFrame:
    """Rows of the given export files, without the emptiness check (lazy)."""
    return events.filter(F.col("source_file").isin(list(files)))
