"""The exact source text of JSON elements and fields.

Spark's JSON functions write values anew (``1e3`` comes back as ``1000.0``), so
these helpers look for where an element or a field begins and ends instead.
They don't judge what lies between: the load parses every element anyway.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING = r'"(?:[^"\\]|\\.)*+"'
_TOKEN = re.compile(_STRING + r"|[\[\]{},]", re.DOTALL)
_FIELD = re.compile(rf"\s*({_STRING})\s*:\s*", re.DOTALL)
_BLANK = " \t\r\n"


def _pieces(text: str, opening: str) -> Iterator[str]:
    """What lies between the commas of the array or object that the text is; a last empty piece if it isn't a whole one."""
    start = len(text) - len(text.lstrip(_BLANK))
    depth, any_yet = 0, False
    if text[start : start + 1] == opening:
        for token in _TOKEN.finditer(text, start):
            mark = token[0]
            if mark in "[{":
                depth += 1
                start = token.end() if depth == 1 else start
            elif mark in "]}":
                depth -= 1
            if (mark == "," and depth == 1) or depth == 0:
                piece = text[start : token.start()].strip(_BLANK)
                start = token.end()
                if piece or any_yet or depth:
                    yield piece
                any_yet = True
            if depth == 0:
                if not text[start:].strip(_BLANK):
                    return
                break
    if rest := text[start:].strip(_BLANK):
        yield rest
    yield ""


def array_elements(text: str) -> Iterator[str]:
    """The text of each element of a JSON array, as given.

    If the text is anything but one whole array, its last element is empty.  No
    real element is, so a reader can tell.
    """
    return _pieces(text, "[")


def object_fields(text: str) -> dict[str, str]:
    """The text of each field's value of a JSON object, as given; of a repeated key, the last one."""
    found = {}
    for piece in _pieces(text, "{"):
        if name := _FIELD.match(piece):
            found[json.loads(name[1], strict=False)] = piece[name.end() :]
    return found


def field_source(record: Column, name: Column) -> Column:
    """The text of field ``name`` in each record as given, NULL where it is missing.  Meant for the few rows under review."""

    @F.pandas_udf("string")
    def source(records: pd.Series, names: pd.Series) -> pd.Series:
        return pd.Series([object_fields(r).get(n) for r, n in zip(records, names)], dtype=object)

    return source(record, name)
