"""Declared-schema readers for the traffic tables.

Reading with a declared schema keeps jobs stable when files gain columns and
lets Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TRAFFIC_LINES_SCHEMA = (
    "line_id bigint, sensor string, shard string, line_no bigint, line string, "
    "landed_at timestamp"
)
TRAFFIC_RECORDS_SCHEMA = (
    "rec_id bigint, collector string, seq bigint, txn_key string, tag string, "
    "payload string, received_at timestamp"
)
CASE_LABELS_SCHEMA = (
    "case_id bigint, account_number string, opened_at timestamp, closed_at timestamp, "
    "disposition string, analyst_note string"
)
SENSORS_SCHEMA = (
    "sensor string, site string, net_zone string, installed_at timestamp, "
    "retired_at timestamp"
)

SCHEMAS = {
    "traffic_lines": TRAFFIC_LINES_SCHEMA,
    "traffic_records": TRAFFIC_RECORDS_SCHEMA,
    "portal_records": TRAFFIC_RECORDS_SCHEMA,
    "case_labels": CASE_LABELS_SCHEMA,
    "sensors": SENSORS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the traffic tables from ``tables_dir`` with its schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_traffic_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw landed log lines: one row per line, copies included."""
    return spark.read.schema(TRAFFIC_LINES_SCHEMA).parquet(path)


def read_traffic_records(spark: SparkSession, path: str) -> DataFrame:
    """Gateway records, already split into key, tag and payload."""
    return spark.read.schema(TRAFFIC_RECORDS_SCHEMA).parquet(path)


def read_case_labels(spark: SparkSession, path: str) -> DataFrame:
    """Outcomes of fraud investigations per account."""
    return spark.read.schema(CASE_LABELS_SCHEMA).parquet(path)


def read_sensors(spark: SparkSession, path: str) -> DataFrame:
    """The edge sensors that write the log."""
    return spark.read.schema(SENSORS_SCHEMA).parquet(path)
