"""Named jobs over a folder of traffic tables.

Every function here takes a :class:`SparkSession` and the folder holding
``traffic_lines.parquet``, ``traffic_records.parquet``,
``portal_records.parquet``, ``case_labels.parquet`` and ``sensors.parquet``, reads what it needs with a
declared schema and returns the job's result as a DataFrame (nothing is
collected).  These are the jobs a scheduler or notebook calls by name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators.quality import flag_lines, flag_records
from ..operators.records import dedup_lines as _dedup
from ..sources.tables import read_table, read_traffic_lines, table_path
from . import clients, graphs, history, incremental, jobs, model, portal, profiles, reports, retention, rings, views
from .workspace import new_work_dir


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "traffic_lines")


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "traffic_records")


# --- the log jobs ---------------------------------------------------------------


def log_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row of 17 strings per transaction of the landed log."""
    return jobs.log_to_table(_lines(spark, tables_dir))


def log_to_table_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log job in strict mode: raises on the first bad line."""
    return jobs.log_to_table_strict(_lines(spark, tables_dir))


def records_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per transaction of the gateway feed, keys cleaned."""
    return jobs.records_to_table(_records(spark, tables_dir), clean_keys=True)


def widen_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per gateway key as given, with no key cleaning."""
    return jobs.widen_records(_records(spark, tables_dir))


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line the strict job would reject, with its reasons."""
    return flag_lines(_lines(spark, tables_dir))


def quarantine_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every gateway record that strict mode would reject, with its reasons."""
    return flag_records(_records(spark, tables_dir))


def dedup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed log with one row per line id."""
    return _dedup(_lines(spark, tables_dir))


# --- record-level views -----------------------------------------------------------


def clean_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.clean_records(_lines(spark, tables_dir))


def group_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.group_transactions(_lines(spark, tables_dir))


def pair_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.pair_fields(_lines(spark, tables_dir))


def pivot_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.sections(_lines(spark, tables_dir))


def payload_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.payload_tokens(_lines(spark, tables_dir))


def payload_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.payload_attributes(_lines(spark, tables_dir))


def decode_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.decoded_tokens(_lines(spark, tables_dir))


# --- per-section tables -----------------------------------------------------------


def request_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.section_table(_lines(spark, tables_dir), ["method", "page"])


def header_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.section_table(_lines(spark, tables_dir), ["host", "user_agent"])


def cookie_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.section_table(_lines(spark, tables_dir), ["jsession_id", "eshr"])


_ENDPOINTS = ["client_ip", "client_port", "server_ip", "server_port"]


def connection_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.section_table(_lines(spark, tables_dir), _ENDPOINTS, "compat")


def connection_columns_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.section_table(_lines(spark, tables_dir), _ENDPOINTS, "labelled")


def param_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = ["customer_email_address", "om_req_id", "account_number", "notes"]
    return views.section_table(_lines(spark, tables_dir), names)


def customer_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.section_table(_lines(spark, tables_dir), ["customer_email_address"])


def request_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.section_table(_lines(spark, tables_dir), ["om_req_id"])


def agent_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.section_table(_lines(spark, tables_dir), ["user_agent_changed"])


def xdata_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.section_table(_lines(spark, tables_dir), ["sdata"])


# --- reports on the log and the feed ----------------------------------------------


def tag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.tag_profile(_lines(spark, tables_dir))


def key_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.key_skew(_lines(spark, tables_dir))


def late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.late_lines(_lines(spark, tables_dir))


def shard_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.shard_quality(_lines(spark, tables_dir))


def records_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.records_quality(_records(spark, tables_dir))


def retired_sensor_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    sensors = read_table(spark, tables_dir, "sensors")
    return reports.retired_sensor_lines(_lines(spark, tables_dir), sensors)


def site_daily_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    sensors = read_table(spark, tables_dir, "sensors")
    return reports.site_daily_traffic(_lines(spark, tables_dir), sensors)


def repeated_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.repeated_tags(_lines(spark, tables_dir))


def empty_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.empty_transactions(_lines(spark, tables_dir))


def approx_heavy_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_heavy_keys(_lines(spark, tables_dir))


def approx_payload_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_payload_length_quantiles(_lines(spark, tables_dir))


def sample_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sample_transactions(_lines(spark, tables_dir))


# --- reports on the wide table ------------------------------------------------------


def _wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.wide_table(_lines(spark, tables_dir))


def _wide_t(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.wide_with_time(_lines(spark, tables_dir))


def page_method_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.page_method_counts(_wide(spark, tables_dir))


def top_pages_per_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_pages_per_host(_wide(spark, tables_dir))


def traffic_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.traffic_rollup(_wide(spark, tables_dir))


def agent_header_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.agent_header_pairs(_wide(spark, tables_dir))


def transactions_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.transactions_per_hour(_wide_t(spark, tables_dir))


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.session_summary(_wide_t(spark, tables_dir))


def account_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.account_activity(_wide_t(spark, tables_dir))


def shared_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.shared_emails(_wide(spark, tables_dir))


def shared_client_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.shared_client_ips(_wide(spark, tables_dir))


def request_code_reuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.request_code_reuse(_wide(spark, tables_dir))


def eshr_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.eshr_parts(_wide(spark, tables_dir))


def employee_account_access(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.employee_account_access(_wide(spark, tables_dir))


def email_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.email_domains(_wide(spark, tables_dir))


def approx_distinct_clients_per_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_distinct_per(_wide(spark, tables_dir), "page", "client_ip", "clients")


def approx_distinct_accounts_per_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_distinct_per(
        _wide(spark, tables_dir), "host", "account_number", "accounts"
    )


def email_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.email_changes(_wide_t(spark, tables_dir))


def case_traffic_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    cases = read_table(spark, tables_dir, "case_labels")
    return reports.case_traffic_summary(_wide_t(spark, tables_dir), cases)


# --- the logged-in area -----------------------------------------------------------------


def _portal_t(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portal.feed_with_time(read_table(spark, tables_dir, "portal_records"))


def takeover_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfers that closely follow a change of credentials and a new payee."""
    return portal.takeover_sequences(_portal_t(spark, tables_dir))


def session_takeover_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions at which a session's account, client address or user agent changes."""
    return portal.session_takeover_signals(_portal_t(spark, tables_dir))


def session_page_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often one page follows another within a session."""
    return portal.session_page_flows(_portal_t(spark, tables_dir))


def staff_access_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which an employee touched far more accounts than usual."""
    return portal.staff_access_anomalies(_portal_t(spark, tables_dir))


def account_request_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions per account and minute, with those above a threshold marked."""
    return portal.account_request_rate(_portal_t(spark, tables_dir))


# --- incremental load -----------------------------------------------------------------


def incremental_log_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load traffic_lines hour by hour into a fresh target; return the table.

    The lines are read without redistribution so each hour's filter reaches
    the Parquet scan.
    """
    work = new_work_dir(spark, "incremental-load")
    lines = read_traffic_lines(spark, table_path(tables_dir, "traffic_lines"))
    return incremental.incremental_log_load(spark, lines, f"{work}/target", f"{work}/state")


# The start of the retention period that :func:`log_retention` applies.
RETAINED_SINCE = dt.datetime(2026, 3, 6, tzinfo=dt.timezone.utc)


def log_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log without expired transactions, written as a new log and read back."""
    cases = read_table(spark, tables_dir, "case_labels")
    logs = new_work_dir(spark, "retained-logs")
    return read_traffic_lines(spark, retention.write_retained_log(_lines(spark, tables_dir), cases, RETAINED_SINCE, logs))


def transaction_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state that each transaction's wide row has had."""
    return history.transaction_history(_lines(spark, tables_dir))


def account_daily_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily activity of each account over the log, the gateway and the portal."""
    feeds = [profiles.feed_transactions(read_table(spark, tables_dir, t)) for t in ("traffic_records", "portal_records")]
    return profiles.account_daily_profile([profiles.line_transactions(_lines(spark, tables_dir)), *feeds])


# --- graphs, models and client families ----------------------------------------------------


def identity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts, emails and sessions linked into identity clusters."""
    return graphs.identity_components(_wide(spark, tables_dir))


def fraud_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How densely each account's group is linked by shared client addresses."""
    return rings.fraud_rings(_wide(spark, tables_dir))


def risk_propagation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud risk spread from confirmed fraud accounts over shared addresses."""
    cases = read_table(spark, tables_dir, "case_labels")
    return graphs.risk_propagation(_wide(spark, tables_dir), cases)


def fraud_account_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-fitted fraud score of every account seen in the traffic."""
    cases = read_table(spark, tables_dir, "case_labels")
    return model.fraud_account_model(_wide_t(spark, tables_dir), cases)


def agent_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client families of user agents and AGENT payloads, with posing flags."""
    return clients.agent_clusters(_wide(spark, tables_dir))


def transaction_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unusual each transaction's attribute values are."""
    return clients.transaction_anomaly_scores(_wide(spark, tables_dir))
