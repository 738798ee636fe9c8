"""Column expressions for the tagged-log format.

Everything here builds a :class:`pyspark.sql.Column` from built-in functions,
so the work stays in the JVM and inside whole-stage code generation where
Spark supports it.  The rules follow the log format exactly:

* a line splits on every tab; trailing empty pieces are dropped;
* tags and payloads are trimmed of every character up to U+0020, the set
  that Java's ``String.trim`` removes (Spark's ``trim`` leaves tabs);
* a payload without ``=`` has no tokens; otherwise it splits on ``&`` and
  each trimmed token gives a key (text before the first ``=``) and a value
  (text between the first and the second ``=``);
* among tokens that feed one column, the last one wins, even if empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what Java's String.trim removes at both ends.
JAVA_WHITESPACE = "".join(chr(code) for code in range(0x21))

# The seven tags whose payloads feed the wide table, in output order of use.
KNOWN_TAGS = ("REQUEST", "HEADERS", "BARS", "TCP", "PARAMS", "AGENT", "XDATA")

# Form keys that always name the customer's email address.
EMAIL_KEYS = ("emailId", "emailId.emailId", "emailAddress")

# Form keys that carry the account number; neither spelling is preferred.
ACCOUNT_KEYS = ("accountNumber", "wcAccountNumber")

# A double-encoded at sign, restored in customer email addresses.
ENCODED_AT = "%2540"

def _empty() -> Column:
    return F.lit("")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def jtrim(c: Column | str) -> Column:
    """Trim every character up to U+0020 from both ends, as Java does."""
    return F.btrim(col_of(c), F.lit(JAVA_WHITESPACE))


def line_pieces(line: Column | str, sep: str = "\t") -> Column:
    """Split a line on every separator, dropping trailing empty pieces.

    A line of separators only gives ``[""]``, so its first piece is empty.
    """
    return F.split(F.rtrim(col_of(line), F.lit(sep)), _regex_literal(sep), -1)


def has_pieces(line: Column | str, count: int, sep: str = "\t") -> Column:
    """True when :func:`line_pieces` gives at least ``count`` pieces (two or more).

    That is so when anything but separators follows the first ``count - 1``
    separators.  One match finds it, without trimming or splitting the line.
    """
    s = _regex_literal(sep)
    return col_of(line).rlike(f"^(?:[^{s}]*{s}){{{count - 1}}}{s}*[^{s}]")


def first_pieces(line: Column | str, count: int, sep: str = "\t") -> Column:
    """The first ``count`` pieces of a line that has as many, then the rest of it unsplit."""
    return F.split(col_of(line), _regex_literal(sep), count + 1)


def _regex_literal(s: str) -> str:
    return "".join("\\" + ch if ch in r"\^$.|?*+()[]{}" else ch for ch in s)


def is_trace_key(key: Column | str, prefix: str = "T") -> Column:
    """True when a key starts with the trace prefix, in either case."""
    first = F.substring(col_of(key), 1, len(prefix))
    return F.upper(first) == F.lit(prefix.upper())


def normalize_key(key: Column | str, source: str = "JS", target: str = "DD") -> Column:
    """Rewrite every J and S in a key to D so related lines share a key."""
    return F.translate(col_of(key), source, target)


def tokens(payload: Column | str) -> Column:
    """``array<struct<pos:int, k:string, v:string>>`` of a payload.

    Empty when the payload is NULL or has no ``=``.  ``pos`` is 1-based.
    """
    p = col_of(payload)
    pieces = F.when(F.contains(p, F.lit("=")), F.split(p, "&", -1)).otherwise(
        F.array().cast("array<string>")
    )
    trimmed = F.transform(pieces, jtrim)
    return F.transform(
        trimmed,
        lambda x, i: F.struct(
            (i + 1).alias("pos"),
            F.split_part(x, F.lit("="), F.lit(1)).alias("k"),
            F.split_part(x, F.lit("="), F.lit(2)).alias("v"),
        ),
    )


def last_value(toks: Column, predicate) -> Column:
    """Value of the last token matching ``predicate``; ``''`` when none does."""
    return F.coalesce(
        F.try_element_at(F.filter(toks, predicate), F.lit(-1)).getField("v"), _empty()
    )


def last_value_of(toks: Column, *keys: str) -> Column:
    """Value of the last token whose key is one of ``keys`` (case-sensitive)."""
    if len(keys) == 1:
        return last_value(toks, lambda t: t.getField("k") == F.lit(keys[0]))
    return last_value(toks, lambda t: t.getField("k").isin(*keys))


# A percent sign not followed by two hexadecimal digits.
BAD_ESCAPE = r"%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?\z)"


def _decode_once(value: Column) -> Column:
    """Form-decode as UTF-8; null on a bad escape, signs such as ``%+1`` included."""
    return F.when(~value.rlike(BAD_ESCAPE), F.try_url_decode(value))


def decode_twice(value: Column | str) -> Column:
    """Form-decode twice as UTF-8; ``''`` if either pass meets a bad escape.

    ``+`` becomes a space on each pass, so ``%2B`` ends as a space and only
    ``%252B`` as ``+``.  Invalid UTF-8 byte sequences become U+FFFD.
    """
    return F.coalesce(_decode_once(_decode_once(col_of(value))), _empty())


def is_email_token(t: Column) -> Column:
    """A form token naming the customer's email address.

    The three exact keys always count; any other key containing ``email`` in
    any case counts only when its value holds a double-encoded at sign.
    """
    k, v = t.getField("k"), t.getField("v")
    return k.isin(*EMAIL_KEYS) | (
        F.contains(F.lower(k), F.lit("email")) & F.contains(v, F.lit(ENCODED_AT))
    )


def customer_email(param_tokens: Column) -> Column:
    """Last email-like form value with every ``%2540`` turned into ``@``."""
    return F.replace(last_value(param_tokens, is_email_token), F.lit(ENCODED_AT), F.lit("@"))


def request_code(raw: Column | str) -> Column:
    """The third piece of a composite request id such as ``1:2:CODE:4``.

    With a ``%`` the value is decoded once as UTF-8 first and then split on
    ``:``, or on a literal ``%3A`` when a ``%`` remains and no ``:`` appears.
    Without a ``%`` it is split on ``:`` unless it contains ``blank`` in any
    case.  A bad escape, a missing piece or NULL gives ``''``.
    """
    x = col_of(raw)
    decoded = F.try_url_decode(x)
    encoded_branch = (
        F.when(decoded.isNull(), _empty())
        .when(F.contains(decoded, F.lit(":")), F.split_part(decoded, F.lit(":"), F.lit(3)))
        .when(F.contains(decoded, F.lit("%")), F.split_part(decoded, F.lit("%3A"), F.lit(3)))
        .otherwise(_empty())
    )
    plain_branch = F.when(
        F.contains(x, F.lit(":")) & ~F.contains(F.lower(x), F.lit("blank")),
        F.split_part(x, F.lit(":"), F.lit(3)),
    ).otherwise(_empty())
    return F.coalesce(
        F.when(F.contains(x, F.lit("%")), encoded_branch).otherwise(plain_branch), _empty()
    )


def whole_payload(section: Column | str) -> Column:
    """Keep an opaque (already trimmed) payload longer than one UTF-16 unit."""
    c = col_of(section)
    keep = (F.length(c) > 1) | (F.octet_length(c) == 4)
    return F.when(keep, c).otherwise(_empty())
