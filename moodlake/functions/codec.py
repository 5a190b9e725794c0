"""Message body codecs: UTF-8 checks, JSON decoding and encoding, landing keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reasons a news message body cannot be decoded, in the order they are tested.
NO_BODY = "no_body"
INVALID_UTF8 = "invalid_utf8"
NOT_JSON = "not_json"
NOT_OBJECT = "not_object"
# Reasons a post message body is not snapshot CSV.
BAD_HEADER = "bad_header"
BAD_CSV = "bad_csv"
# Reason for any message of a topic no job consumes.
UNKNOWN_TOPIC = "unknown_topic"

_JSON_WS = "[ \\t\\n\\r]*"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def body_text(value: Column | str) -> Column:
    """Binary body as text; check ``utf8_valid`` before trusting it."""
    return _col(value).cast("string")


def utf8_valid(value: Column | str) -> Column:
    """True when the binary body is valid UTF-8 (NULL stays NULL)."""
    return F.is_valid_utf8(body_text(value))


def empty_body(value: Column | str) -> Column:
    value = _col(value)
    return value.isNull() | (F.length(value) == 0)


def parse_single_json(text: Column | str) -> Column:
    """The one JSON value of a text at ``$[0]``; NULL or other content when it is not one.

    JSON parsers stop behind the first complete value.  The text is therefore parsed as
    the first element of an array whose second is its MD5: only a single value leaves
    that digest in second place (see ``json_object_reason``).
    """
    text = _col(text)
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), F.md5(text), F.lit('"]')))


def json_object_reason(value: Column | str, text: Column | str | None = None,
                       parsed: Column | str | None = None) -> Column:
    """Why a binary body is not one JSON object, or NULL when it is.

    White space around the value is allowed; a leading byte-order mark is not.
    ``text`` and ``parsed`` may name columns already holding the body as text
    and its ``parse_single_json`` result, so the body is parsed only once.
    """
    value = _col(value)
    text = body_text(value) if text is None else _col(text)
    parsed = parse_single_json(text) if parsed is None else _col(parsed)
    single = F.coalesce(F.try_variant_get(parsed, "$[1]", "string") == F.md5(text), F.lit(False))
    return (F.when(empty_body(value), F.lit(NO_BODY))
            .when(~utf8_valid(value), F.lit(INVALID_UTF8))
            .when(~single, F.lit(NOT_JSON))
            .when(~text.rlike("^" + _JSON_WS + "\\{"), F.lit(NOT_OBJECT)))


def json_field(value: Column | str, field: str) -> Column:
    """String value of a top-level field, case-sensitive; absent or null gives NULL."""
    return F.try_variant_get(parse_single_json(body_text(value)), f"$[0].{field}", "string")


def json_body(*cols: Column | str) -> Column:
    """UTF-8 JSON object of the given columns, NULL fields kept as JSON null."""
    return F.to_json(F.struct(*[_col(c) for c in cols]),
                     {"ignoreNullFields": "false"}).cast("binary")


def record_key(topic: Column | str, partition: Column | str, offset: Column | str) -> Column:
    """'{topic}-{partition}-{offset}', the identity of one message."""
    return F.format_string("%s-%d-%d", _col(topic), _col(partition), _col(offset))


def landing_key(topic: Column | str, partition: Column | str, offset: Column | str) -> Column:
    """'{topic}-{partition}-{offset}.csv', the object name a message lands under."""
    return F.format_string("%s-%d-%d.csv", _col(topic), _col(partition), _col(offset))
