"""Wide tables for analysts who may not see personal values.

Personal values become tokens: HMAC-SHA-256 of the value under a secret, in
built-in functions.  Equal values have equal tokens, so counts and joins come
out as before, and without the secret no token can be made from a guess.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN_COLUMNS = ("account_number", "customer_email_address", "jsession_id", "client_ip", "eshr")
FREE_TEXT_COLUMNS = ("notes", "sdata")

_BLOCK = 64  # bytes that SHA-256 takes at a time
LEAST_SECRET = 16


def _padded(secret: bytes) -> tuple[bytearray, bytearray]:
    """The secret as HMAC mixes it into its inner and its outer hash."""
    block = (hashlib.sha256(secret).digest() if len(secret) > _BLOCK else secret).ljust(_BLOCK, b"\0")
    return bytearray(b ^ 0x36 for b in block), bytearray(b ^ 0x5C for b in block)


def _token(name: str) -> Column:
    """The value's HMAC in hexadecimal digits; emails are taken in lower case."""
    value = F.lower(name) if name == "customer_email_address" else F.col(name)
    inner = F.unhex(F.sha2(F.concat("_inner", value.cast("binary")), 256))
    return F.when(F.col(name) == "", "").otherwise(F.sha2(F.concat("_outer", inner), 256))


def pseudonymous_transactions(wide: DataFrame, secret: bytes) -> DataFrame:
    """``wide`` with tokens for personal values and without free text.

    ``''`` stays ``''``.  The secret comes from the caller, at least 16 bytes.
    It travels as a table of one row, so plans and logs do not show it.
    """
    if len(secret) < LEAST_SECRET:
        raise ValueError(f"the secret must have at least {LEAST_SECRET} bytes")
    keys = wide.sparkSession.createDataFrame([_padded(secret)], "_inner binary, _outer binary")
    columns = {name: _token(name) for name in TOKEN_COLUMNS} | {name: F.lit("") for name in FREE_TEXT_COLUMNS}
    return wide.crossJoin(F.broadcast(keys)).withColumns(columns).select(wide.columns)


def write_pseudonymous_table(wide: DataFrame, secret: bytes, path: str) -> None:
    """Write the table of tokens to ``path``, which holds no original value."""
    pseudonymous_transactions(wide, secret).write.mode("errorifexists").parquet(path)
