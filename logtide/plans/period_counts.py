"""Distinct accounts, client addresses and sessions of any period, from hourly summaries.

Each hour of traffic is summed up once in three sketches of bounded size.
Sketches of several hours merge, and a value seen in many of them counts
once, so a range of any length is answered without reading the log again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COUNTED = {"accounts": "account_number", "client_ips": "client_ip", "sessions": "jsession_id"}
SUMMARY_SCHEMA = "hour_start timestamp, accounts binary, client_ips binary, sessions binary"

# Registers of a sketch, as a power of two: a standard error of 0.8 per cent, at most 16 KB each.
PRECISION = 14


def _hour(seconds: Column) -> Column:
    return F.timestamp_seconds(F.floor(seconds / 3600) * 3600)


def hourly_summaries(wide_t: DataFrame, precision: int = PRECISION) -> DataFrame:
    """One row for each UTC hour with transactions, with a sketch of each kind of value."""
    return wide_t.groupBy(_hour(F.unix_seconds("txn_time")).alias("hour_start")).agg(
        *[F.hll_sketch_agg(F.when(F.col(c) != "", F.col(c)), precision).alias(name) for name, c in COUNTED.items()]
    )


def write_hourly_summaries(wide_t: DataFrame, path: str) -> None:
    """Store the summaries of ``wide_t`` at ``path``; hours of later loads go to a path of their own."""
    hourly_summaries(wide_t).coalesce(1).write.mode("errorifexists").parquet(path)


def read_hourly_summaries(spark: SparkSession, *paths: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(*paths)


def distinct_counts(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Estimated distinct values of each period: period_start, period_end, accounts, client_ips, sessions.

    ``periods`` has rows (period_start, period_end) of whole UTC hours, the end
    excluded.  Estimates are within 5 per cent of the exact count, and 0 for a
    period without transactions.  An hour summed up in parts counts once.
    """
    spans = periods.select("period_start", "period_end").distinct()
    last = F.unix_seconds("period_end") - 1
    hours = F.sequence(F.unix_seconds("period_start"), last, F.lit(3600))
    asked = spans.where(last >= F.unix_seconds("period_start")).select("*", F.explode(hours).alias("_s"))
    asked = asked.select("period_start", "period_end", F.timestamp_seconds("_s").alias("hour_start"))
    merged = asked.join(summaries, "hour_start").groupBy("period_start", "period_end").agg(
        *[F.hll_sketch_estimate(F.hll_union_agg(name)).cast("double").alias(name) for name in COUNTED]
    )
    found = spans.join(merged, ["period_start", "period_end"], "left")
    return found.select("period_start", "period_end", *[F.coalesce(name, F.lit(0.0)).alias(name) for name in COUNTED])
