"""Readers for stored tables and hand-kept files: history, ledgers by day or month, catalogs.

Ledgers are stored partitioned by ``run_date``, so a day or month read
prunes partitions and never lists the rest of the ledger. A missing table
reads as an empty one with the right columns, so a first run works.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulso.operators.releases import _d
from pulso.sources.store import path_exists
from pulso.sources.tables import SCHEMAS

HISTORY_SCHEMA = SCHEMAS["gap_history"]


def scan_history(spark: SparkSession, path: str, schema: T.StructType = HISTORY_SCHEMA, date_col: str = "date",
                 start=None, end=None) -> DataFrame:
    """A stored history table, optionally cut to ``[start, end]`` (pushed to the scan), without incomplete rows.

    A table that does not exist yet reads as empty.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(path)
    if start is not None:
        df = df.where(F.col(date_col) >= _d(start))
    if end is not None:
        df = df.where(F.col(date_col) <= _d(end))
    return df.na.drop()


def scan_query(spark: SparkSession, query: str, args: dict | None = None) -> DataFrame:
    """Run caller SQL with named parameters (never string formatting), then drop incomplete rows."""
    return spark.sql(query, args=args or {}).na.drop()


LEDGER_SCHEMA = SCHEMAS["ledger"]


def _ledger(spark: SparkSession, path: str, fmt: str) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    reader = spark.read.schema(LEDGER_SCHEMA)
    if fmt == "csv":
        reader = reader.option("header", True).option("mode", "PERMISSIVE")
        return reader.csv(path)
    return reader.parquet(path)


def read_ledger_day(spark: SparkSession, path: str, day, fmt: str = "parquet") -> DataFrame:
    """The ledger rows of one run day (a partition-pruned read); empty with the ledger columns if none."""
    df = _ledger(spark, path, fmt)
    if df is None:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return df.where(F.col("run_date") == _d(day))


def read_ledger_month(spark: SparkSession, path: str, day, fmt: str = "parquet") -> DataFrame:
    """The ledger rows of ``day``'s calendar month up to ``day`` (partition-pruned)."""
    df = _ledger(spark, path, fmt)
    if df is None:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    d = _d(day)
    return df.where((F.col("run_date") >= F.trunc(d, "month")) & (F.col("run_date") <= d))


CATALOG_SCHEMA = SCHEMAS["catalog"]


def read_catalog_json(spark: SparkSession, path: str) -> DataFrame:
    """A catalog kept as a JSON array of records (one file may hold the whole array)."""
    return spark.read.schema(CATALOG_SCHEMA).option("multiLine", True).json(path)


CATALOG_CSV_SCHEMA = T.StructType([f for f in CATALOG_SCHEMA.fields if f.name != "measures"]
                                  + [T.StructField("measures", T.StringType())])


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Quoted CSV with a header line. Quotes are doubled within quotes, and a quoted text may hold line breaks.

    Short or malformed rows keep their missing cells as NULL (permissive mode).
    """
    return (spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE").option("multiLine", True)
            .option("quote", '"').option("escape", '"').csv(path))


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """A catalog kept as a quoted CSV; ``measures`` is a JSON list of ``{series_id, label}`` in one cell."""
    return read_csv(spark, path, CATALOG_CSV_SCHEMA).withColumn("measures", F.from_json("measures", CATALOG_SCHEMA["measures"].dataType))


#: Catalog files hold the measures as two lists of equal length: series ids and labels.
LISTS = ["series", "labels"]
PLAIN_FIELDS = [f for f in CATALOG_SCHEMA.fields if f.name != "measures"]


def read_catalog_files(spark: SparkSession, json_path: str | None = None, csv_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Catalogs kept as JSON arrays of records and as CSV, in one table; and the rows left out, each with its ``reason``.

    Measures stand in two parallel lists, ``series`` and ``labels``; in CSV every field is text, lists are JSON text,
    empty text is no value, and a row needs a name and a subtitle.
    """
    lists = [T.StructField(name, T.ArrayType(T.StringType())) for name in LISTS]
    found = []
    if json_path:
        record = T.StructType([*PLAIN_FIELDS, *lists, T.StructField("unread", T.StringType())])
        rows = spark.read.schema(record).option("multiLine", True).option("columnNameOfCorruptRecord", "unread").json(json_path)
        found.append(rows.select(*record.names).withColumn("reason", F.when(F.col("unread").isNotNull(), "not a catalog record")))
    if csv_path:
        texts = T.StructType([T.StructField(name, T.StringType()) for name in [f.name for f in PLAIN_FIELDS] + LISTS])
        rows = read_csv(spark, csv_path, texts).select(*[F.nullif(F.col(name), F.lit("")).alias(name) for name in texts.names])
        factor = F.col("multiplier").try_cast("double")
        unnamed = F.col("name").isNull() | F.col("subtitle").isNull()
        reason = F.when(F.col("multiplier").isNotNull() & factor.isNull(), "multiplier is not a number").when(unnamed, "no name or subtitle")
        found.append(rows.withColumns({"reason": reason, "multiplier": factor, "unread": F.lit(None).cast("string")} | {name: parse_list(name) for name in LISTS}))
    every = union_batches(*found)
    series, labels = F.col("series"), F.col("labels")
    reason = (F.when(F.col("reason").isNotNull(), F.col("reason")).when(F.col("indicator_id").isNull(), "no indicator_id")
              .when(series.isNull() | labels.isNull(), "no list of series or labels").when(F.size(series) != F.size(labels), "lists of different length"))
    measures = F.transform(F.arrays_zip("series", "labels"), lambda m: F.struct(m["series"].alias("series_id"), m["labels"].alias("label")))
    checked = every.withColumns({"reason": reason, "measures": measures})
    return checked.where("reason IS NULL").select(*CATALOG_SCHEMA.names), checked.where("reason IS NOT NULL").drop("measures")


def parse_list(text) -> Column:
    """A list written as JSON text (``["a", "b"]``) as ``array<string>``; NULL when it is not one."""
    return F.from_json(F.col(text) if isinstance(text, str) else text, T.ArrayType(T.StringType()))


def union_batches(*frames: DataFrame) -> DataFrame:
    """Union by column name; duplicates stay and columns missing from a frame are NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def period_range(df: DataFrame, start, end=None, col: str = "period") -> DataFrame:
    """Rows with ``col`` in ``[start, end]`` (inclusive); the filter reaches the scan."""
    cond = F.col(col) >= _d(start)
    if end is not None:
        cond = cond & (F.col(col) <= _d(end))
    return df.where(cond)
