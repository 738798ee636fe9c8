"""Daily activity profiles of accounts over several feeds, as input for fraud models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.extract import extract_columns
from ..operators.records import clean_records, log_order, records_from_feed
from ..operators.sections import pivot_sections
from .reports import utc_day

TRAILING_DAYS = 7

_MEASURES = ("transactions", f"client_ips_{TRAILING_DAYS}d", "new_client_ips", "new_user_agents")


def line_transactions(lines: DataFrame) -> DataFrame:
    """Account, address, user agent and time of the transactions of a landed log."""
    records = clean_records(lines)
    return _transactions(pivot_sections(records, log_order(records), extra_aggs={"at": F.min("landed_at")}))


def feed_transactions(records: DataFrame) -> DataFrame:
    """The same of a feed of gateway records."""
    cleaned = records_from_feed(records, clean_keys=True)
    return _transactions(pivot_sections(cleaned, F.col("seq"), extra_aggs={"at": F.min("received_at")}))


def _transactions(sections: DataFrame) -> DataFrame:
    return extract_columns(sections, ["account_number", "client_ip", "user_agent"], keep=["at"])


def account_daily_profile(feeds: list[DataFrame]) -> DataFrame:
    """One row per account and UTC day with traffic, over the transactions of all ``feeds``.

    ``transactions_7d`` and ``client_ips_7d`` cover the day and the six
    before it; ``new_client_ips`` and ``new_user_agents`` count values that
    the account shows for the first time.  Empty accounts, addresses and user
    agents are left out.

    Transactions are reduced to counts of distinct values for each day before
    anything is ordered, so a window never holds more than the days of one
    account, or of one of its values.
    """
    traffic = reduce(DataFrame.unionByName, feeds).where(F.col("account_number") != "")
    days = (
        traffic.groupBy("account_number", utc_day(F.col("at")).alias("day"), "client_ip", "user_agent")
        .agg(F.count(F.lit(1)).alias("transactions"))
        .checkpoint()
    )

    def seen(column: str) -> DataFrame:
        """Each value's days, with the day of its next appearance and whether it is new."""
        by_day = Window.partitionBy("account_number", column).orderBy("day")
        values = days.where(F.col(column) != "").select("account_number", column, "day").distinct()
        return values.select(
            "account_number",
            "day",
            F.lead("day").over(by_day).alias("next"),
            F.lag("day").over(by_day).isNull().cast("bigint").alias("new"),
        )

    # A value counts for the days after it, up to its next appearance: once for every day.
    last = F.least(F.date_add("day", TRAILING_DAYS - 1), F.date_sub("next", 1))
    addresses = seen("client_ip").select("account_number", F.col("day").alias("since"), "new", F.explode(F.sequence("day", last)).alias("day"))
    parts = [
        days.select("account_number", "day", "transactions"),
        addresses.select(
            "account_number",
            "day",
            F.lit(1).cast("bigint").alias(f"client_ips_{TRAILING_DAYS}d"),
            F.when(F.col("day") == F.col("since"), F.col("new")).alias("new_client_ips"),
        ),
        seen("user_agent").select("account_number", "day", F.col("new").alias("new_user_agents")),
    ]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    daily = together.groupBy("account_number", "day").agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in _MEASURES])
    trailing = Window.partitionBy("account_number").orderBy(F.unix_date("day")).rangeBetween(1 - TRAILING_DAYS, 0)
    profile = daily.withColumn(f"transactions_{TRAILING_DAYS}d", F.sum("transactions").over(trailing))
    return profile.where("transactions > 0").select(
        "account_number",
        "day",
        "transactions",
        f"transactions_{TRAILING_DAYS}d",
        f"client_ips_{TRAILING_DAYS}d",
        "new_client_ips",
        "new_user_agents",
    )
