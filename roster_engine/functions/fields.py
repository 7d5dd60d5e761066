"""Typing of JSON element fields as Column expressions.

Elements are parsed once into a VARIANT (``try_parse_json``), which is NULL
for text that is not complete JSON.  Fields are then looked up by exact,
case-sensitive name and taken as text, SQL NULL when the field is missing or a
JSON null.  The typed value comes from that text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

# ISO-8601 date or date-time: date, optional 'T' or space and time with optional
# fraction, optional 'Z' or numeric zone offset, surrounding white space allowed.
ISO_DATE_TIME = (
    r"^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?))?"
    r"(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*$"
)
# The usual form, which Spark casts as it is.
_PLAIN_DATE_TIME = r"^\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)?$"


def with_computed(df: DataFrame, *columns: Column) -> DataFrame:
    """Adds columns that are computed once a row.

    Spark copies the expression of a plain column into every filter and column
    that reads it, so steps that build on each other multiply their work.  It
    doesn't look through the rows of an exploded array.
    """
    return df.select("*", F.inline_outer(F.array(F.struct(*columns))))


def _framed(record: Column) -> Column:
    """The element inside two arrays, where it must end as it should, or they don't have one and two items.

    The parser ignores what follows a complete value.
    """
    return F.try_parse_json(F.concat(F.lit("[["), record, F.lit("],7]")))


def is_alone(framed: Column) -> Column:
    """True when the frame holds one complete element and nothing else; may be NULL instead of false."""
    def item(path: str) -> Column:
        return F.try_variant_get(framed, path, "variant")

    return item("$[0][1]").isNull() & (F.try_variant_get(framed, "$[1]", "int") == 7) & item("$[2]").isNull()


def parse_element(record: Column) -> Column:
    """The element as VARIANT, NULL when it is not complete JSON."""
    framed = _framed(record)
    return F.when(is_alone(framed), F.try_variant_get(framed, "$[0][0]", "variant"))


def with_framed(df: DataFrame) -> DataFrame:
    """Adds ``framed``, the element in ``record`` parsed inside its frame, from which fields are read without a copy of the element."""
    return with_computed(df, _framed(F.col("record")).alias("framed"))


def with_fields(df: DataFrame, names: list[str]) -> DataFrame:
    """Adds ``<name>_text`` of the fields of ``framed``: the text after JSON unescaping (numbers as written), NULL if null or missing."""
    return with_computed(df, *[_field(n, "string").alias(f"{n}_text") for n in names])


def _field(name: str, kind: str) -> Column:
    return F.try_variant_get("framed", f"$[0][0].{name}", kind)


def is_json_object(record: Column, parsed: Column) -> Column:
    """True when the element parses and is a JSON object (not an array or scalar)."""
    return parsed.isNotNull() & record.rlike(r"^\s*\{")


def _whole(name: str) -> Column:
    """True when the field is a JSON number without a fraction, or a string of digits."""
    text = F.col(f"{name}_text")
    return text.rlike(r"^[0-9]+$") | (text.rlike(r"^-[0-9]+$") & ~F.to_json(_field(name, "variant")).startswith('"'))


def whole_int32(name: str) -> Column:
    """BIGINT value of a field that is a whole number in the signed 32-bit range, given
    as a JSON number or a string of digits; NULL for anything else (fractions,
    words, numbers out of range)."""
    value = F.col(f"{name}_text").try_cast("bigint")
    return F.when(_whole(name) & value.between(INT32_MIN, INT32_MAX), value)


def whole_number(name: str) -> Column:
    """DECIMAL(38,0) value of a field that is any whole number (JSON number or digit string)."""
    return F.when(_whole(name), F.col(f"{name}_text").try_cast("decimal(38,0)"))


def iso_timestamp(text: Column) -> Column:
    """TIMESTAMP_NTZ of ISO-8601 date or date-time text; zone offsets are ignored
    (local time kept); NULL for other text and impossible dates."""
    date_part = F.regexp_extract(text, ISO_DATE_TIME, 1)
    time_part = F.regexp_extract(text, ISO_DATE_TIME, 2)
    local = F.concat(date_part, F.lit(" "), F.when(time_part == "", F.lit("00:00:00")).otherwise(time_part))
    other = F.when(date_part != "", local.try_cast("timestamp_ntz"))
    return F.when(text.rlike(_PLAIN_DATE_TIME), text.try_cast("timestamp_ntz")).otherwise(other)


def fits_length(text: Column, limit: int) -> Column:
    """True when text has at most ``limit`` characters (code points), or when
    everything beyond the limit is spaces."""
    return (F.char_length(text) <= limit) | (F.char_length(F.rtrim(text)) <= limit)


def cut_to_length(text: Column, limit: int) -> Column:
    """Text cut to ``limit`` characters (only ever drops trailing spaces of a fitting value)."""
    return F.when(F.char_length(text) > limit, F.substring(text, 1, limit)).otherwise(text)


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a TIMESTAMP, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def batch_date(path: Column) -> Column:
    """The ``yyyy-mm-dd`` folder of a landing path, as DATE."""
    return F.regexp_extract(path, r"/(\d{4}-\d{2}-\d{2})/", 1).try_cast("date")
