"""The rules of the wide table, each shown by a small log of its own.

All values below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logtide.operators.extract import WIDE_NAMES
from logtide.plans.jobs import BadLineError, log_to_table, log_to_table_strict


def _wide(spark, *lines):
    """The non-empty columns of each transaction of a log; a line is (key, tag, payload)."""
    rows = log_to_table(_lines_df(spark, ["\t".join(line) for line in lines])).collect()
    return {r[0]: {c: v for c, v in zip(WIDE_NAMES[1:], r[1:]) if v != ""} for r in rows}


def _form(spark, payload):
    return _wide(spark, ("D5", "PARAMS", payload))["D5"]


def test_interleaved_transactions_with_late_and_repeated_tags(spark):
    got = _wide(
        spark,
        ("D900", "AGENT", "kiosk/3"),
        ("D901", "REQUEST", "page=/loans&method=HEAD"),
        ("J900", "XDATA", "queue 4"),
        ("D901", "BARS", "eshr=desk%257C12&JSESSIONID=q7"),
        ("D900", "REQUEST", "method=POST&page=/cards/new"),
        ("S901", "REQUEST", "method=PATCH"),
        ("D902", "WEATHER", "rain=1"),
        ("J901", "HEADERS", "user-agent=reader&host=branch.example"),
        ("S900", "AGENT", "kiosk/4"),
    )
    assert got == {
        # Related J and S lines share the D key; the last AGENT line counts.
        "D900": {"user_agent_changed": "kiosk/4", "sdata": "queue 4", "method": "POST", "page": "/cards/new"},
        # The later REQUEST line replaces the earlier one whole, its page included.
        "D901": {"method": "PATCH", "eshr": "desk|12", "jsession_id": "q7", "user_agent": "reader", "host": "branch.example"},
        # An unknown tag gives a row, but no column.
        "D902": {},
    }


def test_an_empty_last_payload_clears_its_columns(spark):
    assert _wide(spark, ("D1", "BARS", "JSESSIONID=w"), ("D1", "BARS", " ", "x")) == {"D1": {}}


@pytest.mark.parametrize("key", ["", "Trace9", "t9"])
def test_blank_and_trace_keys_are_dropped(spark, key):
    assert _wide(spark, (key, "XDATA", "seen"), ("D2", "XDATA", "kept")) == {"D2": {"sdata": "kept"}}


def test_keys_keep_lower_case_and_leading_space(spark):
    got = _wide(spark, ("SJ4S", "XDATA", "upper"), ("sj4s", "XDATA", "lower"), (" T4", "XDATA", "space"))
    assert got == {"DD4D": {"sdata": "upper"}, "sj4s": {"sdata": "lower"}, " T4": {"sdata": "space"}}


def test_short_lines_are_dropped_and_a_fourth_piece_is_ignored(spark):
    assert _wide(spark, ("D3", "XDATA"), ("D3", "XDATA", "third", "fourth")) == {"D3": {"sdata": "third"}}


def test_tags_are_trimmed_but_case_sensitive(spark):
    got = _wide(spark, ("D6", "\u0002TCP ", "serverPort=8443"), ("D6", "Agent", "robot"))
    assert got == {"D6": {"server_port": "8443"}}


def test_a_value_ends_at_its_second_equals_sign_and_the_last_token_wins(spark):
    got = _wide(spark, ("D7", "REQUEST", "page=/find?q=rates=low&method=GET&method=TRACE"), ("D8", "REQUEST", "page=/x&page"))
    # A token without an equals sign has an empty value, and that wins too.
    assert got == {"D7": {"page": "/find?q", "method": "TRACE"}, "D8": {}}


def test_whole_payloads_need_more_than_one_character(spark):
    assert _wide(spark, ("D8", "AGENT", "z"), ("D8", "XDATA", "k=1&k=2")) == {"D8": {"sdata": "k=1&k=2"}}


@pytest.mark.parametrize(
    "raw, decoded",
    [
        ("tea+and%2Bmilk", "tea and milk"),  # a plus is a space on both passes
        ("five%252Bsix", "five+six"),
        ("na%25C3%25AFve", "na\u00efve"),
        ("%C3", "\ufffd"),
        ("half%2", ""),
        ("rate%25", ""),  # good on the first pass, a bare percent sign on the second
        ("%+1x", ""),
        ("%25%2B1", ""),
        ("%25+1", ""),
    ],
)
def test_notes_are_decoded_twice_or_not_at_all(spark, raw, decoded):
    assert _form(spark, f"notes={raw}").get("notes", "") == decoded


@pytest.mark.parametrize(
    "payload, email",
    [
        ("emailAddress=lee%2540mail.example", "lee@mail.example"),
        ("backupEMAIL=kim%2540mail.example", "kim@mail.example"),
        ("emailId=lee%2540mail.example&backupEMAIL=kim", "lee@mail.example"),  # no encoded at sign
        ("emailId=lee%40mail.example", "lee%40mail.example"),
        ("emailAddress=lee&emailId=", ""),
    ],
)
def test_customer_email(spark, payload, email):
    assert _form(spark, payload).get("customer_email_address", "") == email


@pytest.mark.parametrize(
    "raw, code",
    [
        ("9:8:zx81:7", "zx81"),
        ("9%3A8%3Azx81", "zx81"),
        ("9%253A8%253Azx81%253A7", "zx81"),
        ("blank:8:zx81", ""),
        ("BLANK%3A8%3Azx81", "zx81"),  # an encoded id is not checked for blanks
        ("9:8", ""),
        ("9:8:zx81:%q", ""),
    ],
)
def test_request_code(spark, raw, code):
    assert _form(spark, f"_om_req_id={raw}").get("om_req_id", "") == code


def test_either_account_key_counts_and_the_last_wins(spark):
    assert _form(spark, "wcAccountNumber=31&accountNumber=32") == {"account_number": "32"}


def _lines_df(spark, lines, shard="s/2026-03-02T00/part-00.log"):
    when = dt.datetime(2026, 3, 2, 0, 30)
    rows = [(i + 1, "edge-x", shard, i + 1, line, when) for i, line in enumerate(lines)]
    return spark.createDataFrame(
        rows, "line_id long, sensor string, shard string, line_no long, line string, landed_at timestamp"
    )


def test_copies_change_nothing(spark):
    lines = ["D1\tREQUEST\tmethod=GET&page=/a", "D1\tREQUEST\tmethod=PUT"]
    df = _lines_df(spark, lines)
    doubled = df.unionByName(df)
    assert sorted(log_to_table(doubled).collect()) == sorted(log_to_table(df).collect())


BAD = {
    "F1": "\t\t",
    "F2": "D1\tREQUEST\t",
    "F3": "D1\tREQUEST\tmethod=GET&=",
    "F4": "D1\tPARAMS\taccountNumber=1&myEmail",
    "F5": "D1\tPARAMS\t_om_req_id=1:2:ab1:%zz",
    "F6": "D1\tPARAMS\t_om_req_id=1:2",
}


def test_overwritten_bad_value_still_fails_strict(spark):
    df = _lines_df(spark, ["D1\tPARAMS\t_om_req_id=1:2", "D1\tPARAMS\t_om_req_id=1:2:ab1"])
    with pytest.raises(BadLineError, match="F6"):
        log_to_table_strict(df)


def test_good_lines_pass_strict(spark):
    df = _lines_df(spark, ["D1\tREQUEST\tmethod=GET&page=/a", "D1\tTCP\tclientIp=10.0.0.1"])
    assert log_to_table_strict(df).count() == 1


def test_tcp_layouts_swap_the_middle_columns(spark):
    df = _lines_df(spark, ["D1\tTCP\tclientIp=a&serverIp=b&clientPort=c&serverPort=d"])
    compat = log_to_table(df, "compat").select("client_ip", "client_port", "server_ip", "server_port")
    labelled = log_to_table(df, "labelled").select("client_ip", "client_port", "server_ip", "server_port")
    assert tuple(compat.first()) == ("a", "b", "c", "d")
    assert tuple(labelled.first()) == ("a", "c", "b", "d")
