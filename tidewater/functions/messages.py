"""Decoding and parsing of message payloads, all as built-in column expressions.

A payload is *valid* when its bytes are UTF-8 and the text is one JSON
object.  Invalid payloads are never raised on by default; they carry a
reason instead, so one bad message cannot stop a job:

* ``utf8``       - the bytes are not valid UTF-8
* ``json``       - the text is not JSON (empty, cut off, ...)
* ``not_object`` - valid JSON, but an array, a scalar or ``null``
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


REASON_UTF8 = "utf8"
REASON_JSON = "json"
REASON_NOT_OBJECT = "not_object"

# Exact creation_date layout of the strict parser: seconds plus a fraction
# of one to six digits, no zone suffix.
STRICT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# ISO layout with an optional fraction of one to six digits and optional 'Z'.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?$"
STRICT_FRACTION_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}$"

# The JSON parser rewrites numbers with a fraction, an exponent or a minus zero (1.50
# becomes 1.5).  Such numbers are quoted first: each match goes on where the last one ended,
# steps over whole strings and nested values, and ends with a number field of the object.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_INSIDE = r'[^"{}\[\]]'
_NESTED = rf"(?:{_INSIDE}|{_STRING})*+"
for _ in range(3):
    _NESTED = rf"(?:{_INSIDE}|{_STRING}|[{{\[]{_NESTED}[}}\]])*+"
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
NUMBER_FIELDS = (rf'\G((?:^\s*+\{{)?(?:[^"{{}}\[\]0-9-]|{_STRING}|[{{\[]{_NESTED}[}}\]])*+)({_NUMBER})(?=\s*+[,}}])')
REWRITTEN_NUMBER = r'"\s*+:\s*+-?(?:[0-9]++[.eE]|(?<=-)0)'


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(value="value") -> Column:
    """The payload bytes as text, or null when they are not valid UTF-8.

    Nothing is trimmed or replaced: re-encoding the text gives the bytes back.
    """
    text = _col(value).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def _strict_json(text, kind: str) -> Column:
    """The text as the only element of a JSON array, so that nothing may follow it."""
    return F.from_json(F.concat(F.lit("["), _col(text), F.lit("]")), kind,
                       {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def _quoted_numbers(text) -> Column:
    """JSON text in which numbers that the parser would rewrite are strings of their literals."""
    text = _col(text)
    return F.when(text.rlike(REWRITTEN_NUMBER), F.regexp_replace(text, NUMBER_FIELDS, '$1"$2"')).otherwise(text)


def with_fields(df: DataFrame, text: str, name: str = "fields") -> DataFrame:
    """Add a JSON object text's fields as a map of texts; null for anything but one object.

    One parse gives validity (a non-null map), key presence (an absent key is
    not in the map, a JSON null is a key with a null value) and every field's
    text: a JSON string's characters or a number's literal; nested values
    come back as JSON text.  The parse is a generator's input, since the
    optimizer would copy a plain expression into every use of the fields.
    """
    objects = _strict_json(_quoted_numbers(text), "array<map<string,string>>")
    parsed = df.select("*", F.inline(F.array(F.struct(objects.alias("_objects")))))
    return parsed.withColumn(name, F.when(F.size("_objects") == 1, F.col("_objects")[0])).drop("_objects")


def rejection_reason(text, fields) -> Column:
    """Why a decoded payload is not one JSON object (null when it is)."""
    text, fields = _col(text), _col(fields)
    return (F.when(text.isNull(), F.lit(REASON_UTF8))
             .when(fields.isNull(),
                   F.when(F.size(_strict_json(text, "array<string>")) == 1, F.lit(REASON_NOT_OBJECT))
                    .otherwise(F.lit(REASON_JSON))))


def parse_messages(df: DataFrame, fields: list[str], value: str = "value",
                   strict: bool = False) -> DataFrame:
    """Add ``payload``, ``fields`` (map), ``error`` and one text column per field.

    Field columns hold the JSON string's characters or a JSON number's
    literal, untrimmed; they are null when the key is absent, holds JSON
    null, or the message is invalid.  ``has_key`` tells an absent key from a
    JSON null.  With ``strict=True`` the first invalid message fails the job.
    """
    staged = with_fields(df.withColumn("payload", decode_utf8(value)), "payload")
    staged = staged.withColumn("error", rejection_reason("payload", "fields"))
    if strict:
        failure = F.raise_error(F.concat(F.lit("invalid message: "), F.col("error")))
        staged = staged.withColumn("fields", F.when(F.col("error").isNull(), F.col("fields")).otherwise(failure))
    others = [c for c in staged.columns if c not in fields]
    return staged.select(*others, *[F.col("fields")[f].alias(f) for f in fields])


def valid_messages(parsed: DataFrame) -> DataFrame:
    """Rows of ``parse_messages`` output whose payload is one JSON object."""
    return parsed.where(F.col("fields").isNotNull())


def has_key(name: str, fields: str = "fields") -> Column:
    """True when the payload object has the key, even if its value is null."""
    return F.map_contains_key(F.col(fields), F.lit(name))


def strict_timestamp(text) -> Column:
    """UTC time of ``yyyy-MM-ddTHH:mm:ss.f`` text (1-6 fraction digits), else null.

    Texts without a fraction, with a zone suffix, with a space for ``T`` or
    with an impossible clock time give null.
    """
    text = _col(text)
    # Parse with an explicit zone so the result does not depend on the
    # session time zone.
    parsed = F.try_to_timestamp(F.concat(text, F.lit("Z")),
                                F.lit(STRICT_TIMESTAMP_FORMAT + "X"))
    return F.when(text.rlike(STRICT_FRACTION_PATTERN), parsed)


def iso_timestamp(text) -> Column:
    """UTC time of ISO ``yyyy-MM-ddTHH:mm:ss`` text with optional fraction and 'Z'."""
    text = _col(text)
    bare = F.regexp_replace(text, "Z$", "")
    parsed = F.try_to_timestamp(F.concat(bare, F.lit("Z")),
                                F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]X"))
    return F.when(text.rlike(ISO_TIMESTAMP_PATTERN), parsed)


def attribute_event_time(attributes="attributes", name: str = "creation_date") -> Column:
    """Event time carried in a message attribute.

    All digits means epoch milliseconds; anything else is read as RFC 3339
    text with a zone and converted to UTC.  Missing or unreadable gives null.
    """
    raw = _col(attributes)[name]
    # Later than year 30000 is no event time (and would overflow).
    number = F.when(raw.rlike(r"^[0-9]+$"), raw.try_cast("bigint"))
    millis = F.when(number < 10**15, F.timestamp_millis(F.least(number, F.lit(10**15))))
    rfc3339 = F.when(
        raw.rlike(r"^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$"),
        F.try_to_timestamp(F.upper(F.translate(F.regexp_replace(raw, r"(\.\d{1,6})\d*", "$1"), " ", "T")),
                           F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")))
    return F.coalesce(millis, rfc3339)


def integer_text(text) -> Column:
    """Base-10 integer of a text such as ``"14"`` or ``14``; null if not numeric."""
    text = _col(text)
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))
