"""Publication logs kept as one CSV file per day, read into a ledger keyed by indicator.

Such a log has the columns ``source``, ``indicator`` (a display name) and ``posted``; its day stands only in the
file's name, ``2024-05-31.csv``. Names are compared exactly, and a name that several indicators share can't tell
which of them was published, so it gets no id. A file of no bytes is a day without publications.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulso.sources.tables import SCHEMAS

LOG_COLUMNS = ["source", "indicator", "posted"]
LOG_DAY = r"(\d{4}-\d{2}-\d{2})\.csv$"
LINES = pa.schema([(name, pa.string()) for name in [*LOG_COLUMNS, "file", "reason"]])


def log_lines(content: bytes) -> pa.Table:
    """The lines of one log as text. An unquoted empty cell is NULL, a quoted one is the empty text."""
    return pyarrow.csv.read_csv(
        pa.BufferReader(content), parse_options=pyarrow.csv.ParseOptions(newlines_in_values=True),
        read_options=pyarrow.csv.ReadOptions(use_threads=False, block_size=max(len(content), 1)),
        convert_options=pyarrow.csv.ConvertOptions(
            include_columns=LOG_COLUMNS, column_types={name: pa.string() for name in LOG_COLUMNS},
            null_values=[""], strings_can_be_null=True, quoted_strings_can_be_null=False))


def read_logs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of every file; a file that can't be read gives one row with the ``reason``."""
    for batch in batches:
        for file, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            try:
                if not re.search(LOG_DAY, file):
                    raise ValueError("the file's name is not a day")
                lines, reason = log_lines(content.as_buffer().to_pybytes()), None
            except (ValueError, KeyError) as error:  # Arrow's errors are among them
                lines, reason = pa.table({name: pa.nulls(1, pa.string()) for name in LOG_COLUMNS}), str(error)
            files, reasons = (pa.repeat(pa.scalar(text, pa.string()), lines.num_rows) for text in (file, reason))
            yield from lines.append_column("file", files).append_column("reason", reasons).cast(LINES).to_batches()


def read_publication_logs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Log lines of all files under ``folder`` (source, indicator_name, posted, run_date), and the unreadable files (file, reason)."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").load(folder)
    lines = files.select("path", "content").mapInArrow(read_logs, ", ".join(f"{name} string" for name in LINES.names))
    day = F.try_to_date(F.regexp_extract("file", LOG_DAY, 1), "yyyy-MM-dd")
    dated = lines.withColumn("run_date", day).withColumn("reason", F.coalesce("reason", F.when(F.col("run_date").isNull(), "no such day")))
    good = dated.where("reason IS NULL").select("source", F.col("indicator").alias("indicator_name"), F.col("posted").try_cast("boolean").alias("posted"), "run_date")
    return good, dated.where("reason IS NOT NULL").select("file", "reason").distinct()


def keyed_by_indicator(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per source, display name and day: whether it was posted, its number of log ``lines``, the number of catalog
    rows of that name (``matches``), and the indicator's id if there is just one."""
    names = catalog.groupBy("source", F.col("name").alias("indicator_name")).agg(F.count(F.lit(1)).alias("matches"), F.min("indicator_id").alias("indicator_id"))
    days = lines.groupBy("source", "indicator_name", "run_date").agg(
        F.coalesce(F.max("posted"), F.lit(False)).alias("posted"), F.count(F.lit(1)).alias("lines"))
    return days.join(names, ["source", "indicator_name"], "left").select(
        "source", F.when(F.col("matches") == 1, F.col("indicator_id")).alias("indicator_id"), "indicator_name", "run_date", "posted",
        "lines", F.coalesce("matches", F.lit(0)).cast("long").alias("matches"))


def names_to_settle(logged: DataFrame) -> DataFrame:
    """Logged names that no indicator or several have, with their days and lines, so that the catalog or the log can be mended."""
    return logged.where("matches <> 1").groupBy("source", "indicator_name", "matches").agg(
        F.min("run_date").alias("first_day"), F.max("run_date").alias("last_day"), F.sum("lines").alias("lines"))


def as_ledger(logged: DataFrame) -> DataFrame:
    """Logged publications in the columns of the ledger, for publishing jobs; logs don't know the reference period."""
    return logged.withColumn("reference_period", F.lit(None).cast("date")).select(SCHEMAS["ledger"].names)
