"""Students over time, and students who seem to be stored more than once.

Loads compare ids only and never update a student.  These operators look at
what that leaves out.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from roster_engine.operators.elements import ELEMENT
from roster_engine.session import written

VALUES = ("birthday", "name", "room", "sex")
#: Characters with the Unicode property White_Space.
_WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def caseless(name: str) -> str:
    """The name for canonical caseless matching, with single spaces and none at the ends."""
    folded = unicodedata.normalize("NFD", unicodedata.normalize("NFD", name).casefold())
    return _WHITE_SPACE.sub(" ", folded).strip(" ")


@F.pandas_udf(StringType())
def _caseless(names: pd.Series) -> pd.Series:
    return names.map(caseless, na_action="ignore")


def students_under_several_ids(students: DataFrame) -> DataFrame:
    """``person, id, name, room`` of each student whose birth date and name match those of another id.

    ``person`` is the smallest id of those that match.  Letter case, white
    space around and between words, and composed or decomposed accents make no
    difference.  Blank names match none.
    """
    keyed = students.select("id", "name", "room", F.to_date("birthday").alias("born"), _caseless("name").alias("called"))
    keyed = written(keyed.filter("called <> ''"), "people")
    shared = keyed.groupBy("born", "called").agg(F.min("id").alias("person"), F.max("id").alias("last")).filter("person <> last")
    return keyed.join(shared, ["born", "called"]).select("person", "id", "name", "room")


def student_history(parsed: DataFrame, stored: DataFrame, rooms: DataFrame) -> DataFrame:
    """``id, version, birthday, name, room, sex, valid_from, valid_to``: every value recorded for each student, by landing time.

    ``parsed`` has the parsed elements, of which those that break no rule and
    name one of ``rooms`` count.  A file that lands again repeats its elements,
    and repeats don't count.  Stored rows come first, without ``valid_from``.
    """
    valid = parsed.filter("rule IS NULL").select(
        *ELEMENT, "record", "id", F.struct("birthday", F.col("name_cut").alias("name"), "room", F.col("sex_cut").alias("sex")).alias("values")
    )
    valid = valid.join(rooms.select(F.col("id").alias("room_id")), F.col("values.room") == F.col("room_id"), "left_semi")
    first = valid.groupBy("file", "pos", "record").agg(F.min(F.struct("landed_at", "id", "values")).alias("e")).select("file", "pos", "e.*")
    seen = first.groupBy("id", "landed_at").agg(F.min(F.struct("file", "pos", "values")).alias("e"))
    before = stored.select("id", F.lit(None).cast("timestamp").alias("valid_from"), F.struct(*VALUES).alias("values"))
    recorded = before.unionByName(seen.select("id", F.col("landed_at").alias("valid_from"), "e.values"))
    timeline = Window.partitionBy("id").orderBy(F.asc_nulls_first("valid_from"))
    last = F.lag("values").over(timeline)
    changes = recorded.withColumn("same", last.isNotNull() & (last == F.col("values"))).filter("NOT same")
    return changes.select(
        "id", F.row_number().over(timeline).alias("version"), "values.*", "valid_from", F.lead("valid_from").over(timeline).alias("valid_to")
    )
