"""Jobs on the logged-in area: takeovers, staff access and paths through the site.

All take the wide table with times (:func:`feed_with_time`).  Within an
account or a session, rows are ordered by time and then by transaction key.
A busy account or session is looked through hour by hour, so it is never one
task's work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.extract import widen
from ..operators.ordered import with_latest_before
from ..operators.records import records_from_feed
from ..operators.sections import first_landed, pivot_sections

TRANSFER_PAGE = "/transfer/confirm"
PAYEE_PAGE = "/payee/add"
CREDENTIAL_PAGES = ("/password/reset", "/profile/email")

_ORDER = ["txn_time", "timestamp"]


def feed_with_time(records: DataFrame) -> DataFrame:
    """The wide table of a record feed plus ``txn_time``, the earliest receipt of each key's records."""
    kept = records_from_feed(records, clean_keys=True)
    sections = pivot_sections(kept, F.col("seq"), extra_aggs=first_landed("received_at"))
    return widen(sections, keep=["first_landed_at"]).withColumnRenamed("first_landed_at", "txn_time")


def _present(name: str) -> Column:
    return F.when(F.col(name) != "", F.col(name))


def takeover_sequences(
    wide_t: DataFrame,
    within_minutes: int = 60,
    change_pages: Sequence[str] = CREDENTIAL_PAGES,
    payee_page: str = PAYEE_PAGE,
    transfer_page: str = TRANSFER_PAGE,
) -> DataFrame:
    """Confirmed transfers that follow a new payee, which follows a change of credentials.

    For each transfer of an account the latest earlier payee counts, and for
    that payee the latest earlier change.  The change must lie at most
    ``within_minutes`` before the transfer.  Only visits to these pages are
    compared; others in between do not matter.
    """
    steps = wide_t.where((F.col("account_number") != "") & F.col("page").isin(transfer_page, payee_page, *change_pages))
    steps = steps.select("account_number", "timestamp", "page", "txn_time")
    change = F.when(F.col("page").isin(*change_pages), F.col("txn_time"))
    changed = with_latest_before(steps, "account_number", _ORDER, {"changed_at": change})
    payee = F.when(F.col("page") == payee_page, F.struct(F.col("txn_time").alias("at"), "changed_at"))
    followed = with_latest_before(changed.where(F.col("page").isin(transfer_page, payee_page)), "account_number", _ORDER, {"payee": payee})
    elapsed = F.unix_micros("txn_time") - F.unix_micros("payee.changed_at")
    return followed.where((F.col("page") == transfer_page) & (elapsed <= within_minutes * 60_000_000)).select(
        "account_number",
        "timestamp",
        F.col("txn_time").alias("transfer_at"),
        F.col("payee.at").alias("payee_at"),
        F.col("payee.changed_at").alias("changed_at"),
    )


def session_takeover_signals(wide_t: DataFrame) -> DataFrame:
    """Transactions whose account, client address or user agent differs from the session's last one.

    Empty values are skipped: they are no change, and the value before them
    still counts.  ``staff`` marks rows with a staff cookie, whose accounts
    change as part of the work.
    """
    watched = ("account_number", "client_ip", "user_agent")
    rows = wide_t.where(F.col("jsession_id") != "").select(
        "jsession_id", "timestamp", "txn_time", *watched, (F.col("eshr") != "").alias("staff")
    )
    seen = with_latest_before(rows, "jsession_id", _ORDER, {f"last_{name}": _present(name) for name in watched})
    changes = {
        name: F.coalesce((F.col(name) != "") & (F.col(name) != F.col(f"last_{name}")), F.lit(False)) for name in watched
    }
    flagged = seen.select(
        "jsession_id",
        "timestamp",
        F.col("txn_time").alias("seen_at"),
        changes["account_number"].alias("account_change"),
        changes["client_ip"].alias("client_ip_change"),
        changes["user_agent"].alias("user_agent_change"),
        "staff",
    )
    return flagged.where("account_change or client_ip_change or user_agent_change")


def session_page_flows(wide_t: DataFrame) -> DataFrame:
    """How often one page follows another within a session, and its share of all steps from the first."""
    visits = wide_t.where((F.col("jsession_id") != "") & (F.col("page") != "")).select("jsession_id", "timestamp", "txn_time", "page")
    steps = with_latest_before(visits, "jsession_id", _ORDER, {"before": F.col("page")}).where(F.col("before").isNotNull())
    pairs = steps.groupBy(F.col("before").alias("page"), F.col("page").alias("next_page")).agg(
        F.count(F.lit(1)).alias("steps"), F.count_distinct("jsession_id").alias("sessions")
    )
    return pairs.withColumn("share", F.col("steps") / F.sum("steps").over(Window.partitionBy("page")))


def staff_access_anomalies(wide_t: DataFrame, factor: float = 3.0) -> DataFrame:
    """Hours in which an employee touched over ``factor`` times their usual number of accounts.

    The usual number is the exact median over the employee's hours with any
    account.  An employee seen in one hour only has no usual number.
    """
    employee = F.split_part(F.col("eshr"), F.lit("|"), F.lit(1))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("txn_time") / 3600) * 3600)
    touched = wide_t.where((F.col("account_number") != "") & (employee != ""))
    hourly = touched.groupBy(employee.alias("employee"), hour.alias("hour_start")).agg(
        F.count_distinct("account_number").alias("accounts")
    )
    own = Window.partitionBy("employee")  # one row an hour
    usual = hourly.withColumn("usual_accounts", F.median("accounts").over(own)).withColumn("_hours", F.count(F.lit(1)).over(own))
    return usual.where((F.col("_hours") > 1) & (F.col("accounts") > factor * F.col("usual_accounts"))).drop("_hours")


def account_request_rate(wide_t: DataFrame, threshold: int = 10) -> DataFrame:
    """Transactions and POST requests per account and minute, marking minutes above ``threshold`` transactions."""
    minute = F.timestamp_seconds(F.floor(F.unix_seconds("txn_time") / 60) * 60)
    counted = wide_t.where(F.col("account_number") != "").groupBy("account_number", minute.alias("minute_start")).agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if(F.col("method") == "POST").alias("post_requests")
    )
    return counted.withColumn("above_threshold", F.col("transactions") > threshold)
