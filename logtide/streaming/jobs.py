"""Structured Streaming versions of the log jobs.

Sources are folders into which landed files arrive (``readStream`` over
Parquet with a declared schema).  Every job keeps its progress under
``checkpoint_dir`` and restarts from it without loss or double output:
``foreachBatch`` sinks write each batch id with overwrite (:class:`BatchLog`).

A sensor may deliver lines days late, so only the hot-key alerts, which are
sent once, drop a line for its age:

* ids of lines taken so far are a table beside the checkpoint, stored by day
  of landing.  A micro-batch is compared with the days it touches only, and
  executors hold no state between batches;
* counts and sessions are stored as parts for each micro-batch, which add up
  or chain when they are read, so a late line corrects its own window;
* the wide-table jobs keep one row of sections per transaction key as state,
  because a late line may update any key.  Run them with the RocksDB state
  store, which keeps that state on disk.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import jtrim, last_value_of, tokens
from ..operators.extract import WIDE_NAMES, widen
from ..operators.quality import each_reason, with_reasons
from ..operators.records import clean_records, log_order, records_from_feed
from ..operators.sections import pivot_sections
from ..sources.tables import TRAFFIC_LINES_SCHEMA, TRAFFIC_RECORDS_SCHEMA
from .sinks import BatchLog

WIDE_SCHEMA = ", ".join(f"{c} string" for c in WIDE_NAMES)


def _read_stream(spark: SparkSession, source: str, schema: str, files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def read_line_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """Landed lines arriving as Parquet files under ``source``."""
    return _read_stream(spark, source, TRAFFIC_LINES_SCHEMA, files_per_trigger)


def read_record_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """Gateway records arriving as Parquet files under ``source``."""
    return _read_stream(spark, source, TRAFFIC_RECORDS_SCHEMA, files_per_trigger)


def _start(writer, checkpoint_dir: str, available_now: bool):
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer


# --- each line once ---------------------------------------------------------------

SEEN_SCHEMA = "line_id bigint, landed_day bigint"


def first_deliveries(lines: DataFrame, seen: BatchLog, batch_id: int) -> DataFrame:
    """The lines of a micro-batch that no earlier batch has taken, each once.

    Copies repeat ``landed_at``, so only ids of the same landing days are read.
    They are joined on the id alone: the lines are already dealt by it and
    need no second shuffle.
    """
    day = F.floor(F.unix_seconds("landed_at") / 86400)
    fresh = lines.dropDuplicates(["line_id"]).withColumn("landed_day", day)
    if batch_id == 0:
        return fresh
    days = [row[0] for row in lines.select(day).distinct().collect()]
    earlier = seen.read_before(lines.sparkSession, SEEN_SCHEMA, batch_id)
    return fresh.join(earlier.where(F.col("landed_day").isin(days)).select("line_id"), "line_id", "left_anti")


def _start_on_new_lines(
    lines: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    available_now: bool,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Call ``handle`` with the new lines of every micro-batch.

    ``prepare`` may add columns to them; it runs once, however often
    ``handle`` reads the lines.
    """
    seen = BatchLog(f"{checkpoint_dir.rstrip('/')}/seen-lines")

    def run(batch: DataFrame, batch_id: int) -> None:
        fresh = first_deliveries(batch, seen, batch_id)
        fresh = (prepare(fresh) if prepare else fresh).persist()
        try:
            handle(fresh.drop("landed_day"), batch_id)
            seen.write(fresh.select("line_id", "landed_day"), batch_id, ["landed_day"])
        finally:
            fresh.unpersist()

    return _start(lines.writeStream.foreachBatch(run), checkpoint_dir, available_now).start()


def start_dedup_lines(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint_dir: str,
    available_now: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append each line id once to the batch log at ``target``."""
    lines = read_line_stream(spark, source, files_per_trigger)
    return _start_on_new_lines(lines, BatchLog(target).write, checkpoint_dir, available_now)


def start_quarantine_lines(
    spark: SparkSession,
    source: str,
    quarantine: str,
    passed: str,
    checkpoint_dir: str,
    available_now: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Divert flagged lines (with reasons) to ``quarantine``, pass the rest on."""
    quarantine_log, passed_log = BatchLog(quarantine), BatchLog(passed)

    def route(judged: DataFrame, batch_id: int) -> None:
        quarantine_log.write(each_reason(judged, "line_id", "shard", "line_no"), batch_id)
        passed_log.write(judged.where(F.size("reasons") == 0).drop("reasons"), batch_id)

    lines = read_line_stream(spark, source, files_per_trigger)
    return _start_on_new_lines(lines, route, checkpoint_dir, available_now, prepare=with_reasons)


QUARANTINE_SCHEMA = "line_id bigint, shard string, line_no bigint, reason string"


# --- windowed monitors --------------------------------------------------------------


def _hourly(records: DataFrame, *by: str) -> DataFrame:
    counts = records.groupBy(F.window("landed_at", "1 hour").alias("w"), *by).agg(F.count(F.lit(1)).alias("lines"))
    return counts.select(F.col("w.start").alias("window_start"), *by, "lines")


def _tags(lines: DataFrame) -> DataFrame:
    """Id, landing time and trimmed tag of the kept lines."""
    return clean_records(lines).select("line_id", "landed_at", jtrim(F.col("field")).alias("tag"))


def _count_tags(tags: DataFrame) -> DataFrame:
    return _hourly(tags, "tag")


def tag_counts_hourly(lines: DataFrame) -> DataFrame:
    """Kept lines per trimmed tag in tumbling UTC hours of landing time."""
    return _count_tags(_tags(lines))


TAG_COUNTS_SCHEMA = "window_start timestamp, tag string, lines bigint"


def start_tag_counts_hourly(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint_dir: str,
    available_now: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Store the tag counts of each micro-batch at ``target``.

    Copies are looked for among ids and tags, so no text of a line is shuffled.
    """
    tags = _tags(read_line_stream(spark, source, files_per_trigger))
    return _start_on_new_lines(tags, BatchLog(target).writer(_count_tags), checkpoint_dir, available_now)


def read_tag_counts(spark: SparkSession, target: str) -> DataFrame:
    """Hourly counts per tag over everything landed so far."""
    parts = BatchLog(target).read_all(spark, TAG_COUNTS_SCHEMA)
    return parts.groupBy("window_start", "tag").agg(F.sum("lines").alias("lines"))


def _session_ids(lines: DataFrame) -> DataFrame:
    """Id, landing time and session id of the cookie lines that name a session."""
    recs = clean_records(lines).where(jtrim(F.col("field")) == "BARS")
    session_id = last_value_of(tokens(F.col("value")), "JSESSIONID")
    return recs.select("line_id", "landed_at", session_id.alias("jsession_id")).where(F.col("jsession_id") != "")


def session_windows(lines: DataFrame, gap: str = "90 minutes") -> DataFrame:
    """Cookie lines per session id, chained while gaps stay within ``gap``."""
    return _chain_sessions(_session_ids(lines), gap)


def _chain_sessions(with_id: DataFrame, gap: str = "90 minutes") -> DataFrame:
    sessions = with_id.groupBy(F.session_window("landed_at", gap).alias("s"), "jsession_id").agg(
        F.count(F.lit(1)).alias("lines")
    )
    return sessions.select(
        "jsession_id",
        F.col("s.start").alias("session_start"),
        F.col("s.end").alias("session_end"),
        "lines",
    )


SESSIONS_SCHEMA = "jsession_id string, session_start timestamp, session_end timestamp, lines bigint"


def start_session_windows(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint_dir: str,
    available_now: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Store the sessions within each micro-batch at ``target``.

    Copies are looked for among ids of lines and sessions, so no text of a line is shuffled.
    """
    with_id = _session_ids(read_line_stream(spark, source, files_per_trigger))
    return _start_on_new_lines(with_id, BatchLog(target).writer(_chain_sessions), checkpoint_dir, available_now)


def read_sessions(spark: SparkSession, target: str) -> DataFrame:
    """Sessions over everything landed so far; parts that overlap or touch are one."""
    parts = BatchLog(target).read_all(spark, SESSIONS_SCHEMA)
    in_order = Window.partitionBy("jsession_id").orderBy("session_start", "session_end")
    reached = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("session_start") <= reached, 0).otherwise(1)
    numbered = parts.withColumn("_opens", opens).withColumn("_session", F.sum("_opens").over(in_order))
    return numbered.groupBy("jsession_id", "_session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("lines").alias("lines"),
    ).drop("_session")


def hot_key_alerts(counts: DataFrame, min_share: float = 0.05, min_lines: int = 20) -> DataFrame:
    """Keys with at least ``min_share`` and ``min_lines`` of an hour's records."""
    totals = counts.groupBy("window_start").agg(F.sum("lines").alias("_total"))
    share = F.col("lines") / F.col("_total")
    return (
        counts.where(F.col("lines") >= min_lines)
        .join(totals, "window_start")
        .where(share >= min_share)
        .select("window_start", "timestamp", "lines", share.alias("share"))
    )


ALERTS_SCHEMA = "window_start timestamp, timestamp string, lines bigint, share double"


def start_hot_key_alerts(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint_dir: str,
    available_now: bool = True,
    files_per_trigger: int | None = None,
    delay: str = "1 hour",
) -> StreamingQuery:
    """Write the alerts of each hour to ``target``, once, when the hour has closed.

    An hour closes when lines have landed ``delay`` after its end; the
    newest hours stay open until then.  Ids and counts are state only until
    their hour closes, and a line that is read still later counts no more.
    """
    records = clean_records(read_line_stream(spark, source, files_per_trigger)).withWatermark("landed_at", delay)
    counts = _hourly(records.dropDuplicatesWithinWatermark(["line_id"]), "timestamp")
    alerts = BatchLog(target)

    def write_closed(closed: DataFrame, batch_id: int) -> None:
        # All keys of an hour arrive together.  They are read twice, the stream's state must not be.
        kept = closed.persist()
        try:
            alerts.write(hot_key_alerts(kept), batch_id)
        finally:
            kept.unpersist()

    return _start(counts.writeStream.outputMode("append").foreachBatch(write_closed), checkpoint_dir, available_now).start()


def read_hot_key_alerts(spark: SparkSession, target: str) -> DataFrame:
    """The alerts written so far."""
    return BatchLog(target).read_all(spark, ALERTS_SCHEMA)


# --- the wide table, kept current ------------------------------------------------------


def _upsert_wide(target: str, tcp_layout: str):
    log = BatchLog(target)

    def write_batch(sections: DataFrame, batch_id: int) -> None:
        log.write(widen(sections, tcp_layout).select(*WIDE_NAMES), batch_id)

    return write_batch


def start_log_to_table(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint_dir: str,
    available_now: bool = True,
    tcp_layout: str = "compat",
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the wide table of landed lines current at ``target``.

    The state holds each key's sections with their log positions; a late
    line updates its key's row from all of its lines, last-wins by log
    position, and the new row replaces the old one in the upsert log.
    """
    recs = clean_records(read_line_stream(spark, source, files_per_trigger))
    sections = pivot_sections(recs, log_order(recs))
    writer = sections.writeStream.outputMode("update").foreachBatch(_upsert_wide(target, tcp_layout))
    return _start(writer, checkpoint_dir, available_now).start()


def start_records_to_table(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint_dir: str,
    available_now: bool = True,
    tcp_layout: str = "compat",
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the wide table of the gateway feed current at ``target``."""
    recs = records_from_feed(read_record_stream(spark, source, files_per_trigger), clean_keys=True)
    sections = pivot_sections(recs, F.col("seq"))
    writer = sections.writeStream.outputMode("update").foreachBatch(_upsert_wide(target, tcp_layout))
    return _start(writer, checkpoint_dir, available_now).start()


def read_wide_table(spark: SparkSession, target: str) -> DataFrame:
    """The current wide table: the latest row of every key."""
    return BatchLog(target).read_latest(spark, WIDE_SCHEMA, ["timestamp"]).select(*WIDE_NAMES)
