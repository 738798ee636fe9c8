"""Reports over the landed log, its records and its wide table.

Every report is a DataFrame-to-DataFrame function built from built-in
aggregates.  Patterns used throughout, for scale:

* counts per group use partial (map-side) aggregation, so a hot key costs
  one row per map task in the shuffle;
* copies of a line are removed only where a count needs it, and after the
  narrow cleaning step so only kept lines are shuffled;
* small dimensions are broadcast after a size check;
* times are bucketed by epoch arithmetic, so hours and days are UTC whatever
  the session time zone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import KNOWN_TAGS, is_trace_key, jtrim, line_pieces, normalize_key
from ..operators.extract import WIDE_NAMES, widen
from ..operators.ordered import with_latest_before
from ..operators.records import clean_records as _clean
from ..operators.records import keep_line, log_order
from ..operators.sections import first_landed, pivot_sections
from .jobs import lines_to_sections
from .sizing import broadcast_if_small
from .views import clean_records


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour of a timestamp."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def _nonempty(c: str) -> Column:
    return F.when(F.col(c) != "", F.col(c))


def wide_with_time(lines: DataFrame, tcp_layout: str = "compat") -> DataFrame:
    """The wide table plus ``txn_time``, each key's earliest landing.

    The time comes from the same aggregation as the sections: one shuffle.
    """
    secs = lines_to_sections(lines, extra_aggs=first_landed())
    return widen(secs, tcp_layout, keep=["first_landed_at"]).withColumnRenamed(
        "first_landed_at", "txn_time"
    )


def wide_table(lines: DataFrame) -> DataFrame:
    """The wide table without times."""
    return widen(lines_to_sections(lines))


# --- log and record quality -------------------------------------------------


def tag_profile(lines: DataFrame) -> DataFrame:
    """Lines, transactions and empty payloads per trimmed tag."""
    empty = jtrim(F.col("value")) == ""
    recs = _clean(lines).select("line_id", "timestamp", jtrim(F.col("field")).alias("tag"), empty.alias("empty"))
    return (
        recs.distinct()
        .groupBy("tag")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("timestamp").alias("transactions"),
            F.count_if("empty").alias("empty_payloads"),
        )
        .withColumn("known", F.col("tag").isin(*KNOWN_TAGS))
    )


def key_skew(lines: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` keys with the most records, with their share of all."""
    recs = clean_records(lines)
    per_key = recs.groupBy("timestamp").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(jtrim(F.col("field"))).alias("tags"),
    )
    total = recs.select(F.count(F.lit(1))).scalar()
    ranking = [F.desc("lines"), F.asc("timestamp")]
    leaders = per_key.orderBy(*ranking).limit(top)
    return leaders.select(
        F.row_number().over(Window.orderBy(*ranking)).cast("int").alias("rank_no"),
        "timestamp",
        "lines",
        "tags",
        (F.col("lines") / total).alias("share"),
    )


def late_lines(
    lines: DataFrame, threshold_seconds: int = 3600, salts: int = 64, hot_records: int = 100_000
) -> DataFrame:
    """Records that landed over ``threshold_seconds`` after their key's first.

    Only keys whose landings span that long are joined back to their records.
    A key of over ``hot_records`` records is dealt over ``salts`` tasks; such
    keys are few, and their number is checked before they are broadcast.
    Copies do not change a key's first landing, so they are removed only from
    the result.
    """
    recs = _clean(lines).select("line_id", "timestamp", "field", "landed_at")
    micros = F.unix_micros("landed_at") - F.unix_micros("first_landed_at")
    spans = recs.groupBy("timestamp").agg(
        F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("_n")
    )
    late_keys = spans.where(micros > threshold_seconds * 1_000_000).select("timestamp", "first_landed_at", "_n").checkpoint()
    hot = late_keys.where(F.col("_n") > hot_records).select("timestamp")
    dealt = F.when(F.col("_hot"), F.pmod(F.xxhash64("line_id"), F.lit(salts)).cast("int")).otherwise(0)
    salted = recs.join(broadcast_if_small(hot.withColumn("_hot", F.lit(True))), "timestamp", "left").withColumn("_salt", dealt)
    copies = F.when(F.col("_n") > hot_records, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    first = late_keys.select("timestamp", "first_landed_at", F.explode(copies).alias("_salt"))
    late = salted.join(first, ["timestamp", "_salt"]).where(micros > threshold_seconds * 1_000_000)
    return late.dropDuplicates(["line_id"]).select(
        "line_id",
        "timestamp",
        "field",
        "landed_at",
        "first_landed_at",
        F.floor(micros / 1_000_000).cast("bigint").alias("delay_seconds"),
    )


def _line_flags(lines: DataFrame) -> dict[str, Column]:
    parts = line_pieces(F.col("line"))
    first = F.get(parts, 0)
    n = F.size(parts)
    blank = first == ""
    trace = ~blank & is_trace_key(first)
    body = ~blank & ~trace
    unknown = body & (n >= 3) & ~jtrim(F.get(parts, 1)).isin(*KNOWN_TAGS)
    return {
        "blank": blank,
        "trace": trace,
        "short": body & (n < 3),
        "extra": body & (n > 3),
        "unknown_tag": unknown,
    }


def shard_quality(lines: DataFrame) -> DataFrame:
    """Per shard: distinct lines, copies and malformed or dropped lines.

    Two-level aggregation: per (shard, line id) first, so copies count once,
    then per shard on the much smaller result.
    """
    flags = _line_flags(lines)
    per_line = lines.groupBy("shard", "line_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max("sensor").alias("sensor"),
        F.max("landed_at").alias("landed_at"),
        *[F.max(cond.cast("int")).alias(name) for name, cond in flags.items()],
    )
    return per_line.groupBy("shard").agg(
        F.max("sensor").alias("sensor"),
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        (F.sum("_rows") - F.count(F.lit(1))).alias("copies"),
        *[F.sum(name).cast("bigint").alias(name) for name in flags],
    )


def records_quality(records: DataFrame) -> DataFrame:
    """Per gateway: distinct records, copies, nulls, blank and trace keys, unknown tags."""
    key = F.col("txn_key")
    flags = {
        "null_tags": F.col("tag").isNull(),
        "null_payloads": F.col("payload").isNull(),
        "blank_keys": key == "",
        "trace_keys": is_trace_key(key),
        "unknown_tags": F.col("tag").isNotNull() & ~jtrim(F.col("tag")).isin(*KNOWN_TAGS),
    }
    per_record = records.groupBy("collector", "rec_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.max(cond.cast("int")).alias(name) for name, cond in flags.items()],
    )
    return per_record.groupBy("collector").agg(
        F.count(F.lit(1)).alias("records"),
        (F.sum("_rows") - F.count(F.lit(1))).alias("copies"),
        *[F.sum(name).cast("bigint").alias(name) for name in flags],
    )


def retired_sensor_lines(lines: DataFrame, sensors: DataFrame) -> DataFrame:
    """Distinct lines that landed from a sensor after its retirement."""
    retired = sensors.where(F.col("retired_at").isNotNull()).select("sensor", "retired_at")
    hits = lines.join(broadcast_if_small(retired), "sensor").where(
        F.col("landed_at") > F.col("retired_at")
    )
    return hits.dropDuplicates(["line_id"]).select(
        "line_id", "sensor", "shard", "line_no", "landed_at", "retired_at"
    )


def site_daily_traffic(lines: DataFrame, sensors: DataFrame) -> DataFrame:
    """Distinct lines, transactions and active sensors per site and UTC day."""
    sites = broadcast_if_small(sensors.select("sensor", "site"))
    key = F.when(keep_line(F.col("line")), normalize_key(F.get(line_pieces(F.col("line")), 0)))
    per_line = (
        lines.join(sites, "sensor", "left")
        .select(
            "line_id",
            "sensor",
            "site",
            utc_day(F.col("landed_at")).alias("landed_day"),
            key.alias("_key"),
        )
        .dropDuplicates(["line_id"])
    )
    return per_line.groupBy("site", "landed_day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("_key").alias("transactions"),
        F.count_distinct("sensor").alias("sensors"),
    )


def repeated_tags(lines: DataFrame) -> DataFrame:
    """Known tags carried by two or more records of one transaction."""
    recs = clean_records(lines)
    tag = jtrim(F.col("field"))
    return (
        recs.where(tag.isin(*KNOWN_TAGS))
        .groupBy("timestamp", tag.alias("tag"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct(jtrim(F.col("value"))).alias("distinct_payloads"),
            F.max_by("line_id", log_order(recs)).alias("last_line_id"),
        )
        .where(F.col("lines") >= 2)
    )


def empty_transactions(lines: DataFrame) -> DataFrame:
    """Transactions with nothing extracted, with their line count and tags."""
    recs = _clean(lines).dropDuplicates(["line_id"])
    extras = {
        "lines": F.count(F.lit(1)),
        "tags": F.array_sort(F.collect_set(jtrim(F.col("field")))),
    }
    secs = pivot_sections(recs, log_order(recs), extra_aggs=extras)
    wide = widen(secs, keep=["lines", "tags"])
    value_cols = [c for c in wide.columns if c not in ("timestamp", "lines", "tags")]
    all_empty = F.lit(True)
    for c in value_cols:
        all_empty = all_empty & (F.col(c) == "")
    return wide.where(all_empty).select("timestamp", "lines", "tags")


# --- approximate summaries ----------------------------------------------------


def approx_heavy_keys(lines: DataFrame, min_share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Keys holding at least ``min_share`` of all records, in one pass.

    The sketch tracks ``tracked`` keys, so its counts are off by well under a
    thousandth of the records.  Keys are returned when their estimate reaches
    ``0.75 * min_share``, which admits every key at ``min_share`` and none
    under half of it.
    """
    least = 0.75 * min_share
    found = clean_records(lines).agg(
        F.expr(f"approx_top_k(timestamp, {math.ceil(1 / least)}, {tracked})").alias("top"),
        F.count(F.lit(1)).alias("total"),
    )
    keys = found.select("total", F.explode("top").alias("key"))
    return keys.where(F.col("key.count") >= F.col("total") * least).select(
        F.col("key.item").alias("timestamp"), F.col("key.count").alias("lines")
    )


def approx_payload_length_quantiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile trimmed payload length per known tag."""
    length = F.char_length(jtrim(F.col("value")))
    recs = _clean(lines).select("line_id", jtrim(F.col("field")).alias("tag"), length.alias("length"))
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    out = recs.where(F.col("tag").isin(*KNOWN_TAGS)).distinct().groupBy("tag").agg(q.alias("_q"))
    return out.select(
        "tag",
        *[F.col("_q")[i].cast("bigint").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def approx_distinct_per(wide: DataFrame, group: str, counted: str, out: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-empty ``counted`` per ``group``."""
    return wide.groupBy(group).agg(
        F.approx_count_distinct(_nonempty(counted), rsd).cast("double").alias(out)
    )


# --- reports on the wide table ------------------------------------------------


def page_method_counts(wide: DataFrame) -> DataFrame:
    return wide.groupBy("method", "page").agg(F.count(F.lit(1)).alias("transactions"))


def top_pages_per_host(wide: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` pages of every host by transactions; ties by page."""
    counts = wide.groupBy("host", "page").agg(F.count(F.lit(1)).alias("transactions"))
    rank = F.row_number().over(
        Window.partitionBy("host").orderBy(F.desc("transactions"), F.asc("page"))
    )
    ranked = counts.withColumn("rank_no", rank.cast("int")).where(F.col("rank_no") <= top)
    return ranked.select("host", "rank_no", "page", "transactions")


def traffic_rollup(wide: DataFrame) -> DataFrame:
    """Transactions per (host, method), per host, and in total."""
    rolled = wide.rollup("host", "method").agg(
        F.count(F.lit(1)).alias("transactions"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0)
    return rolled.select("host", "method", level.cast("int").alias("rollup_level"), "transactions")


def agent_header_pairs(wide: DataFrame) -> DataFrame:
    both = wide.where((F.col("user_agent") != "") & (F.col("user_agent_changed") != ""))
    return both.groupBy("user_agent", "user_agent_changed").agg(
        F.count(F.lit(1)).alias("transactions")
    )


def transactions_per_hour(wide_t: DataFrame) -> DataFrame:
    return wide_t.groupBy(utc_hour(F.col("txn_time")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count(F.when(F.col("account_number") != "", 1)).alias("with_account"),
        F.count(F.when(F.col("method") == "POST", 1)).alias("post_requests"),
    )


def session_summary(wide_t: DataFrame) -> DataFrame:
    return (
        wide_t.where(F.col("jsession_id") != "")
        .groupBy("jsession_id")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count_distinct(_nonempty("account_number")).alias("accounts"),
            F.count_distinct(_nonempty("client_ip")).alias("client_ips"),
            F.min("txn_time").alias("first_seen"),
            F.max("txn_time").alias("last_seen"),
        )
    )


def account_activity(wide_t: DataFrame) -> DataFrame:
    email = F.when(F.col("customer_email_address") != "", F.lower("customer_email_address"))
    return (
        wide_t.where(F.col("account_number") != "")
        .groupBy("account_number")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count_distinct(email).alias("emails"),
            F.count_distinct(_nonempty("jsession_id")).alias("sessions"),
            F.count_distinct(_nonempty("client_ip")).alias("client_ips"),
            F.count_distinct(_nonempty("host")).alias("hosts"),
            F.min("txn_time").alias("first_seen"),
            F.max("txn_time").alias("last_seen"),
        )
    )


def shared_emails(wide: DataFrame, min_accounts: int = 2) -> DataFrame:
    """Emails (case-folded) used by ``min_accounts`` or more account numbers.

    Accounts are de-duplicated per email in a first aggregation, so the
    list built per email holds each account once.
    """
    email = F.lower(F.col("customer_email_address"))
    rows = wide.where(F.col("customer_email_address") != "").select(
        email.alias("email"), _nonempty("account_number").alias("acct")
    )
    per_pair = rows.groupBy("email", "acct").agg(F.count(F.lit(1)).alias("_n"))
    per_email = per_pair.groupBy("email").agg(
        F.count("acct").alias("accounts"),
        F.array_sort(F.collect_list("acct")).alias("account_numbers"),
        F.sum("_n").alias("transactions"),
    )
    return per_email.where(F.col("accounts") >= min_accounts)


def shared_client_ips(wide: DataFrame, min_accounts: int = 3) -> DataFrame:
    return (
        wide.where(F.col("client_ip") != "")
        .groupBy("client_ip")
        .agg(
            F.count_distinct(_nonempty("account_number")).alias("accounts"),
            F.count(F.lit(1)).alias("transactions"),
        )
        .where(F.col("accounts") >= min_accounts)
    )


def request_code_reuse(wide: DataFrame) -> DataFrame:
    return (
        wide.where(F.col("om_req_id") != "")
        .groupBy("om_req_id")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count_distinct(_nonempty("account_number")).alias("accounts"),
        )
        .where(F.col("transactions") >= 2)
    )


def eshr_parts(wide: DataFrame) -> DataFrame:
    """One row per pipe-delimited part of each decoded staff cookie."""
    parts = F.split(F.col("eshr"), r"\|", -1)
    exploded = wide.where(F.col("eshr") != "").select(
        "timestamp", F.posexplode(parts).alias("_p", "part")
    )
    return exploded.select("timestamp", (F.col("_p") + 1).cast("int").alias("pos"), "part")


def employee_account_access(wide: DataFrame) -> DataFrame:
    employee = F.split_part(F.col("eshr"), F.lit("|"), F.lit(1))
    return (
        wide.where((F.col("eshr") != "") & (employee != ""))
        .groupBy(employee.alias("employee"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count_distinct(_nonempty("account_number")).alias("accounts"),
            F.count_distinct(_nonempty("jsession_id")).alias("sessions"),
        )
    )


def email_domains(wide: DataFrame) -> DataFrame:
    address = F.col("customer_email_address")
    domain = jtrim(F.lower(F.substring_index(address, "@", -1)))
    return (
        wide.where(F.contains(address, F.lit("@")))
        .groupBy(domain.alias("domain"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count_distinct(_nonempty("account_number")).alias("accounts"),
        )
    )


def email_changes(wide_t: DataFrame) -> DataFrame:
    """Rows where an account's (case-folded) email differs from its previous one."""
    rows = wide_t.where(
        (F.col("account_number") != "") & (F.col("customer_email_address") != "")
    ).select(
        "account_number",
        "timestamp",
        F.col("txn_time").alias("changed_at"),
        F.lower("customer_email_address").alias("email"),
    )
    seen = with_latest_before(rows, "account_number", ["changed_at", "timestamp"], {"previous_email": F.col("email")})
    changed = seen.where(F.col("previous_email") != F.col("email"))
    return changed.select("account_number", "timestamp", "changed_at", "previous_email", "email")


def case_traffic_summary(wide_t: DataFrame, cases: DataFrame, window_hours: int = 24) -> DataFrame:
    """Each case's account traffic in the ``window_hours`` before it opened."""
    case_rows = cases.dropDuplicates(["case_id"]).select(
        "case_id",
        F.col("account_number").alias("case_account"),
        F.lower("disposition").alias("disposition"),
        "opened_at",
    )
    traffic = wide_t.where(F.col("account_number") != "").select(
        "account_number", "txn_time", "client_ip", "jsession_id"
    )
    start = F.col("opened_at") - F.make_dt_interval(hours=F.lit(window_hours))
    matched = case_rows.join(
        traffic,
        (F.col("case_account") == F.col("account_number"))
        & (F.col("txn_time") >= start)
        & (F.col("txn_time") < F.col("opened_at")),
    )
    per_case = matched.groupBy("case_id").agg(
        F.count(F.lit(1)).alias("transactions_before"),
        F.count_distinct(_nonempty("client_ip")).alias("client_ips_before"),
        F.count_distinct(_nonempty("jsession_id")).alias("sessions_before"),
    )
    # Inner join first, so adaptive execution can split a busy account on
    # either side; cases without traffic come back with zeros.
    return case_rows.join(per_case, "case_id", "left").select(
        "case_id",
        F.col("case_account").alias("account_number"),
        "disposition",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("transactions_before", "client_ips_before", "sessions_before")
        ],
    )


def sample_transactions(lines: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each transaction kept with probability ``fraction``, chosen by key.

    The choice hashes the key with ``seed``, so it is made on the lines
    before grouping: only the sampled keys are shuffled and aggregated, and
    a key is either wholly in or wholly out.
    """
    resolution = 1_000_000
    records = _clean(lines)
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("timestamp")), F.lit(resolution))
    chosen = records.where(bucket < F.lit(int(round(fraction * resolution))))
    return widen(pivot_sections(chosen, log_order(chosen))).select(*WIDE_NAMES)
