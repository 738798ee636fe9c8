"""Column expressions for the tagged-log format (see :mod:`.text`)."""

from .text import (
    ACCOUNT_KEYS,
    EMAIL_KEYS,
    JAVA_WHITESPACE,
    KNOWN_TAGS,
    customer_email,
    decode_twice,
    first_pieces,
    has_pieces,
    is_email_token,
    is_trace_key,
    jtrim,
    last_value,
    last_value_of,
    line_pieces,
    normalize_key,
    request_code,
    tokens,
    whole_payload,
)

__all__ = [
    "ACCOUNT_KEYS",
    "EMAIL_KEYS",
    "JAVA_WHITESPACE",
    "KNOWN_TAGS",
    "customer_email",
    "decode_twice",
    "first_pieces",
    "has_pieces",
    "is_email_token",
    "is_trace_key",
    "jtrim",
    "last_value",
    "last_value_of",
    "line_pieces",
    "normalize_key",
    "request_code",
    "tokens",
    "whole_payload",
]
