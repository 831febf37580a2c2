"""Audits of past publications: what was sent and posted, and what the publisher has revised since."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulso.operators.catalog import bind_measures
from pulso.operators.points import latest_fetch
from pulso.plans.common import table
from pulso.sources.tables import nan_to_null


def outbox_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every release handed over by past runs, with its ledger state and the last earlier day it was posted.

    A release was published more than once exactly where a ``posted`` row has a ``posted_before``.
    """
    release = ["source", "indicator_id", "reference_period"]
    sent = table(spark, base_dir, "outbox").groupBy(*release, "run_date").agg(F.count("*").alias("copies"))
    attempts = (table(spark, base_dir, "ledger").groupBy("source", "indicator_id", "run_date")
                .agg(F.count("*").alias("attempts"), F.bool_or("posted").alias("posted")))
    state = F.when(F.col("attempts").isNull(), "missing").when(F.col("posted"), "posted").otherwise("failed")
    earlier = Window.partitionBy(*release).orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)
    posted_before = F.max(F.when(F.col("ledger_state") == "posted", F.col("run_date"))).over(earlier)
    return (sent.join(attempts, ["source", "indicator_id", "run_date"], "left").withColumn("ledger_state", state)
            .select(*release, "run_date", "copies", F.coalesce("attempts", F.lit(0)).alias("attempts"), "ledger_state",
                    F.when(F.col("reference_period").isNotNull(), posted_before).alias("posted_before")))


def revised_publications(spark: SparkSession, base_dir: str, tolerance: float = 0.001) -> DataFrame:
    """Published figures whose value has changed by more than ``tolerance``, or vanished, since their run day.

    Fetches are first reduced to one per point and fetch day, which is all that "known on the run day"
    needs, so a series with many fetches a day stays small in the join.
    """
    measures = bind_measures(table(spark, base_dir, "catalog"), extra=("source", "multiplier"))
    posted = (table(spark, base_dir, "ledger").where("posted and reference_period is not null")
              .select("source", "indicator_id", "reference_period", "run_date").distinct())
    figures = posted.join(measures, ["source", "indicator_id"]).withColumn("month", F.trunc("reference_period", "month"))
    fetches = table(spark, base_dir, "observations").select(
        "series_id", "period", nan_to_null("value").alias("value"), "fetched_at", F.to_date("fetched_at").alias("day"))
    known = latest_fetch(fetches, ["series_id", "period", "day"]).withColumn("month", F.trunc("period", "month"))
    figure = ["indicator_id", "reference_period", "run_date", "pos", "label", "multiplier"]
    fetch = F.struct("fetched_at", F.col("value").isNotNull().alias("has_value"), "value")
    points = figures.join(known, ["series_id", "month"]).groupBy(*figure, "period").agg(
        F.max(F.when(F.col("day") <= F.col("run_date"), fetch))["value"].alias("then"), F.max(fetch)["value"].alias("now"))
    sums = points.groupBy(*figure).agg(F.sum("then").alias("then"), F.sum("now").alias("now"))
    revised = sums.where(F.col("then").isNotNull() & (F.col("now").isNull() | (F.abs(F.col("now") - F.col("then")) > tolerance)))
    return revised.select(*figure[:-1], (F.col("then") * F.col("multiplier")).alias("value_then"),
                          (F.col("now") * F.col("multiplier")).alias("value_now"))
