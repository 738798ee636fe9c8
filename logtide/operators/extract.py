"""Extraction of the wide columns from a transaction's sections.

The output layout is held as data (:func:`wide_columns`): each column names
the section it reads and how its value is taken.  The per-table jobs
(request, header, cookie, connection, form, agent, xdata) and the wide table
are all generated from it, so they agree by construction.

Each section is tokenised once in its own projection; the column
expressions then filter the token array.  Everything is a built-in
expression, with no Python in the plan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import (
    ACCOUNT_KEYS,
    decode_twice,
    is_email_token,
    last_value,
    last_value_of,
    request_code,
    tokens,
    whole_payload,
)
from ..functions.text import ENCODED_AT


@dataclass(frozen=True)
class WideColumn:
    """One extracted column: the section it reads and how.

    ``raw`` takes the section (its token array when ``tokenised``) to a raw
    value; ``finish`` cleans that value.  They run in separate projections
    so a raw value used several times by ``finish`` is computed once.
    """

    name: str
    section: str
    raw: Callable[[Column], Column]
    finish: Callable[[Column], Column] | None = None
    tokenised: bool = True


def _last(*keys: str) -> Callable[[Column], Column]:
    return lambda toks: last_value_of(toks, *keys)


def _email_raw(toks: Column) -> Column:
    return last_value(toks, is_email_token)


def _restore_at(raw: Column) -> Column:
    return F.replace(raw, F.lit(ENCODED_AT), F.lit("@"))


def _identity(section: Column) -> Column:
    return section


# TCP keys per output column.  "compat" reproduces the historical layout in
# which client_port holds the server's IP and server_ip the client's port;
# "labelled" puts every value under its true name.
TCP_LAYOUTS = {
    "compat": ("clientIp", "serverIp", "clientPort", "serverPort"),
    "labelled": ("clientIp", "clientPort", "serverIp", "serverPort"),
}


def wide_columns(tcp_layout: str = "compat") -> list[WideColumn]:
    """The 16 extracted columns of the wide table, in output order."""
    client_ip, client_port, server_ip, server_port = TCP_LAYOUTS[tcp_layout]
    return [
        WideColumn("method", "request", _last("method")),
        WideColumn("page", "request", _last("page")),
        WideColumn("host", "headers", _last("host")),
        WideColumn("jsession_id", "bars", _last("JSESSIONID")),
        WideColumn("eshr", "bars", _last("eshr"), decode_twice),
        WideColumn("client_ip", "tcp", _last(client_ip)),
        WideColumn("client_port", "tcp", _last(client_port)),
        WideColumn("server_ip", "tcp", _last(server_ip)),
        WideColumn("server_port", "tcp", _last(server_port)),
        WideColumn("customer_email_address", "params", _email_raw, _restore_at),
        WideColumn("om_req_id", "params", _last("_om_req_id"), request_code),
        WideColumn("account_number", "params", _last(*ACCOUNT_KEYS)),
        WideColumn("notes", "params", _last("notes"), decode_twice),
        WideColumn("user_agent", "headers", _last("user-agent")),
        WideColumn("user_agent_changed", "agent", _identity, whole_payload, tokenised=False),
        WideColumn("sdata", "xdata", _identity, whole_payload, tokenised=False),
    ]


WIDE_NAMES = ["timestamp"] + [c.name for c in wide_columns()]


def extract_columns(
    sections: DataFrame,
    names: Sequence[str] | None = None,
    tcp_layout: str = "compat",
    key_col: str = "timestamp",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select ``key_col`` and the named wide columns from a sections table.

    ``keep`` lists further columns of ``sections`` to carry through.
    """
    spec = wide_columns(tcp_layout)
    if names is not None:
        wanted = set(names)
        spec = [c for c in spec if c.name in wanted]
    token_sections = sorted({c.section for c in spec if c.tokenised})
    opaque_sections = sorted({c.section for c in spec if not c.tokenised})
    tokenised = sections.select(
        key_col,
        *keep,
        *[tokens(F.col(s)).alias(f"_tok_{s}") for s in token_sections],
        *[F.col(s) for s in opaque_sections],
    )
    raws = []
    for c in spec:
        src = F.col(f"_tok_{c.section}") if c.tokenised else F.col(c.section)
        raws.append(c.raw(src).alias(c.name))
    raw_values = tokenised.select(key_col, *raws, *keep)
    finished = [
        (c.finish(F.col(c.name)) if c.finish else F.col(c.name)).alias(c.name) for c in spec
    ]
    return raw_values.select(key_col, *finished, *keep)


def widen(sections: DataFrame, tcp_layout: str = "compat", keep: Sequence[str] = ()) -> DataFrame:
    """The wide table: key and 16 strings, ``''`` where nothing was found."""
    return extract_columns(sections, None, tcp_layout, keep=keep)
