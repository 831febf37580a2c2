"""Readers for the landed tables, each with a declared schema.

Declaring the schema skips inference, makes a drifted file fail loudly instead
of silently changing types, and lets Parquet prune columns and push filters
down to the scan. Timestamps are kept as ``timestamp_ntz`` (wall-clock fetch
times with no zone), so no session time zone can shift them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MEASURE = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("label", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "observations": T.StructType([
        T.StructField("series_id", T.StringType()),
        T.StructField("period", T.DateType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
    ]),
    "catalog": T.StructType([
        T.StructField("indicator_id", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("subtitle", T.StringType()),
        T.StructField("icon", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("freq", T.StringType()),
        T.StructField("multiplier", T.DoubleType()),
        T.StructField("transform", T.StringType()),
        T.StructField("report_kind", T.StringType()),
        T.StructField("chart_kind", T.StringType()),
        T.StructField("measures", T.ArrayType(MEASURE)),
    ]),
    "calendar": T.StructType([
        T.StructField("source", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("release_date", T.DateType()),
        T.StructField("release_time", T.StringType()),
        T.StructField("reference_period", T.DateType()),
    ]),
    "ledger": T.StructType([
        T.StructField("source", T.StringType()),
        T.StructField("indicator_id", T.StringType()),
        T.StructField("indicator_name", T.StringType()),
        T.StructField("reference_period", T.DateType()),
        T.StructField("posted", T.BooleanType()),
        T.StructField("run_date", T.DateType()),
    ]),
    "payloads": T.StructType([
        T.StructField("payload_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("content", T.BinaryType()),
    ]),
    "gap_history": T.StructType([
        T.StructField("date", T.DateType()),
        T.StructField("diesel_pct", T.DoubleType()),
        T.StructField("diesel_brl", T.DoubleType()),
        T.StructField("gasolina_pct", T.DoubleType()),
        T.StructField("gasolina_brl", T.DoubleType()),
    ]),
    "offence_months": T.StructType(
        [T.StructField("year", T.IntegerType()), T.StructField("region", T.StringType()),
         T.StructField("offence", T.StringType())]
        + [T.StructField(m, T.LongType()) for m in (
            "janeiro", "fevereiro", "marco", "abril", "maio", "junho",
            "julho", "agosto", "setembro", "outubro", "novembro", "dezembro")]
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table under ``base_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def nan_to_null(c):
    """NaN is not a value here: turn it into NULL on entry (NaN > 0 is true in Spark)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))
