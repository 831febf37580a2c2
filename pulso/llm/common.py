"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulso.session import new_store_dir

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"


def land(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a fresh shared folder and read it back.

    This cuts the lineage: later steps read files that survive the loss of any executor.
    """
    path = new_store_dir(spark, f"llm/{job}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def about(rows: DataFrame, number: int, *key: str) -> DataFrame:
    """About ``number`` of the distinct ``rows``, chosen by the hash of ``key`` under a threshold set from their count.

    Each task sends only its share, however many tasks there are; fewer rows than ``number`` are all taken.
    """
    rows = rows.distinct()
    limit = (1 << 30) * number // max(rows.count(), 1)
    return rows.filter(F.pmod(F.xxhash64(*key), F.lit(1 << 30)) < limit)


def unused(name: str, taken: list[str]) -> str:
    """``name``, with underscores before it until no column has it."""
    while name.lower() in map(str.lower, taken):
        name = f"_{name}"
    return name


def whole_text(text: str | Column) -> Column:
    """The text column with NULL as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
