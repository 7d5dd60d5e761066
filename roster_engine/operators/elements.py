"""Element rules of the roster load.

Input is a landing log ``(file, landed_at, pos, record)``: one row per array
element of one delivery ``(file, landed_at)``.  Rows equal in
``(file, landed_at, pos)`` are copies and count once.  The rules, in the
order a constrained store applies them:

1. ``malformed`` -- some element of the delivery is not a complete JSON
   object, so the whole delivery is refused;
2. ``required``  -- a field is missing or JSON null;
3. ``type``      -- id or room is not a whole number in the signed 32-bit
   range, or birthday is not ISO-8601 text;
4. ``length``    -- name over 255 or sex over 1 character, unless the excess
   is only trailing spaces (then the value is cut);
5. ``foreign_key`` -- applied later, to new ids only (``operators.arrival``).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roster_engine.functions import fields as fx
from roster_engine.functions.json_text import field_source

DELIVERY = ["file", "landed_at"]
ELEMENT = ["file", "landed_at", "pos"]


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # 'int', 'timestamp' or 'text'
    max_length: int | None = None


STUDENT_FIELDS = (
    Field("birthday", "timestamp"),
    Field("id", "int"),
    Field("name", "text", 255),
    Field("room", "int"),
    Field("sex", "text", 1),
)

ROOM_FIELDS = (Field("id", "int"), Field("name", "text", 255))

FIELDS = {"student": STUDENT_FIELDS, "room": ROOM_FIELDS}


def with_last_keys(log: DataFrame) -> DataFrame:
    """The log as it is, in a session where an element may give a key twice, and then the last one counts.

    Spark's parser refuses such elements unless the session allows them.
    """
    log.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return log


def distinct_elements(log: DataFrame) -> DataFrame:
    """One row per element; copies listed twice collapse (map-side)."""
    return with_last_keys(log).dropDuplicates(ELEMENT)


def with_object_flag(elements: DataFrame) -> DataFrame:
    """Adds ``is_object``."""
    whole = F.when(fx.is_alone(F.col("framed")), F.col("framed"))
    return fx.with_framed(elements).withColumn("is_object", fx.is_json_object(F.col("record"), whole)).drop("framed")


def bad_deliveries(flagged: DataFrame) -> DataFrame:
    """``file, landed_at, bad_pos``: deliveries with an element that is not a JSON object."""
    return (
        flagged.filter(~F.col("is_object"))
        .groupBy(*DELIVERY)
        .agg(F.min("pos").alias("bad_pos"))
    )


def _typed(f: Field) -> Column:
    if f.kind == "int":
        return fx.whole_int32(f.name)
    text = F.col(f"{f.name}_text")
    return fx.iso_timestamp(text) if f.kind == "timestamp" else text


def parse_elements(log: DataFrame, kind: str, copies: bool = False) -> DataFrame:
    """Every distinct element with typed fields, its violations and its first rule.

    Columns: ``file, landed_at, pos, record, delivery_ok``; per field the typed
    value ``<f>`` (text fields uncut); ``<f>_cut`` for text fields with a length
    limit; ``violations`` (array of ``rule, column`` for required/type/length, in
    rule order); ``rule`` (the first rule broken, ``malformed`` for a refused
    delivery).

    ``copies`` keeps elements as often as they are listed, so that the log isn't
    shuffled.  It is meant for callers that drop the copies of the few elements
    they return, or take the first element of each id.
    """
    specs = FIELDS[kind]
    elements = with_last_keys(log) if copies else distinct_elements(log)
    # Copies of an element are as good or bad as itself, so this needs no distinct ones.
    bad = bad_deliveries(with_object_flag(log)).select(*DELIVERY, F.lit(True).alias("delivery_bad"))
    joined = elements.join(bad, DELIVERY, "left").select(*ELEMENT, "record", F.col("delivery_bad").isNull().alias("delivery_ok"))
    read = fx.with_fields(fx.with_framed(joined), [f.name for f in specs])
    typed = fx.with_computed(read, *[_typed(f).alias(f.name) for f in specs])
    required, typing, length = [], [], []
    for f in specs:
        present = F.col(f"{f.name}_text").isNotNull()
        required.append(F.when(~present, _violation("required", f.name)))
        if f.kind in ("int", "timestamp"):
            typing.append(F.when(present & F.col(f.name).isNull(), _violation("type", f.name)))
        if f.max_length is not None:
            length.append(
                F.when(present & ~fx.fits_length(F.col(f.name), f.max_length), _violation("length", f.name))
            )
    none = F.array().cast("array<struct<rule:string,column:string>>")
    fine = [F.col(f.name).isNotNull() if f.max_length is None else fx.fits_length(F.col(f.name), f.max_length) for f in specs]
    broken = F.concat(*[F.coalesce(x, none) for x in required + typing + length])
    violations = F.when(reduce(and_, fine), none).otherwise(broken)
    out = fx.with_computed(typed, violations.alias("violations"))
    cuts = {f"{f.name}_cut": fx.cut_to_length(F.col(f.name), f.max_length) for f in specs if f.max_length is not None}
    first = F.when(~F.col("delivery_ok"), F.lit("malformed")).otherwise(
        F.get(F.col("violations"), 0).getField("rule")
    )
    values = [f.name for f in specs]
    return out.withColumns(cuts | {"rule": first}).select(*ELEMENT, "record", "delivery_ok", *values, "violations", *cuts, "rule")


def _violation(rule: str, column: str) -> Column:
    return F.array(F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column")))


def parsed_records(log: DataFrame, kind: str) -> DataFrame:
    """Typed view of elements of fully parsing deliveries, with an ``ok`` flag."""
    specs = FIELDS[kind]
    parsed = parse_elements(log, kind).filter("delivery_ok")
    names = [f.name for f in specs]
    return parsed.select(
        *ELEMENT, *names, F.col("rule").isNull().alias("ok")
    )


def all_violations(parsed: DataFrame) -> DataFrame:
    """``file, landed_at, pos, rule, column, value``: every rule each element breaks."""
    malformed = parsed.filter(~F.col("delivery_ok")).dropDuplicates(ELEMENT).select(
        *ELEMENT, F.lit("malformed").alias("rule"), F.lit("record").alias("column"), F.col("record").alias("value")
    )
    per_field = (
        parsed.filter("delivery_ok AND size(violations) > 0").dropDuplicates(ELEMENT)
        .select(*ELEMENT, "record", F.explode("violations").alias("x"))
        .select(*ELEMENT, "x.rule", "x.column", field_source(F.col("record"), F.col("x.column")).alias("value"))
    )
    return malformed.unionByName(per_field)
