"""Secret scans that link the parts of a credential.

Some strings are secrets by their form alone.  Others, such as forty random
characters, a login name or a host, are harmless by themselves and only worth
a report next to the other parts of a credential.  Such weak candidates are
joined with the strong ones by interval: both must lie in one paragraph, at
most ``reach`` characters apart.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_engine.llm.words import Words, over_texts, packed

REACH = 400

# What is reported by itself: name, pattern, the group that must have a least length, and that length.
STRONG = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 32),
)
# What is reported only near one of the kinds named last.
WEAK = (
    ("key", re.compile(r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]{0,39}[0-9])(?=[a-z0-9+/]{0,39}[A-Z])(?=[A-Z0-9+/]{0,39}[a-z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"), {"access"}),
    ("login", re.compile(r"""\b(?:user(?:name)?|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{2,}""", re.A | re.I), {"assign"}),
    ("endpoint", re.compile(r"""\b(?:https?|ftp|jdbc:[a-z]+|postgres|mysql|redis|amqp)://[^\s"'<>]+""", re.A | re.I), {"assign", "access"}),
)
KINDS = [x[0] for x in (*STRONG, *WEAK)]
# A text without any of these words, in lower case, has no assignment.
_NAMES = ("passw", "secret", "token", "apikey", "api_key")
_HEX_RUNS = np.where(np.isin(np.arange(256), list(b"0123456789abcdef")), np.arange(256), 32).astype(np.uint8)
_BLANK_LINE = re.compile(r"\n[ \t\r]*\n")

Span = tuple[int, int, str]


def possible(texts: pa.Array) -> np.ndarray:
    """Which texts can have a strong span, by tests that are much faster than the patterns."""
    runs = Words(texts, _HEX_RUNS)
    found = np.zeros(len(texts), bool)
    found[runs.text_of()[runs.end - runs.begin >= 32]] = True
    for i in np.flatnonzero(~found):
        if value := texts[int(i)].as_py():
            lower = value.lower()
            found[i] = "AKIA" in value or any(x in lower for x in _NAMES)
    return found


def strong_spans(text: str) -> list[Span]:
    """Spans of the strong kinds, each kind by its own leftmost matches that don't overlap."""
    found = []
    for kind, pattern, group, least in STRONG:
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), m.end(), kind))
    return found


def linked_spans(text: str, strong: list[Span], reach: int = REACH) -> list[Span]:
    """Weak candidates with a complementary strong part in the same paragraph and within ``reach`` characters."""
    if not strong:
        return []
    breaks = [m.start() for m in _BLANK_LINE.finditer(text)]
    taken = _Reach(strong, [])
    found = []
    for kind, pattern, partners in WEAK:
        anchors = _Reach([x for x in strong if x[2] in partners], breaks)
        for m in pattern.finditer(text) if anchors.starts else ():
            a, b = m.span()
            if not taken.meets(a + 1, b - 1, 0) and anchors.meets(a - reach, b + reach, bisect_left(breaks, a)):
                found.append((a, b, kind))
    return found


class _Reach:
    """Spans by start, each with its paragraph and how far those up to it reach in that paragraph."""

    def __init__(self, spans: list[Span], breaks: list[int]):
        spans = sorted(spans)
        self.starts = [a for a, *_ in spans]
        self.scopes = [bisect_left(breaks, a) for a in self.starts]
        self.ends: list[int] = []
        for i, (_, end, _) in enumerate(spans):
            self.ends.append(max(end, self.ends[-1]) if i and self.scopes[i - 1] == self.scopes[i] else end)

    def meets(self, a: int, b: int, scope: int) -> bool:
        """Whether a span of the paragraph begins at ``b`` or before and ends at ``a`` or after."""
        last = min(bisect_right(self.starts, b), bisect_right(self.scopes, scope)) - 1
        return last >= 0 and self.scopes[last] == scope and self.ends[last] >= a


def listed(spans: list[Span]) -> str:
    """``kind:start:end`` by start, then kind; places count code points and the end is exclusive."""
    return ",".join(f"{k}:{a}:{b}" for a, b, k in sorted(spans, key=lambda x: (x[0], KINDS.index(x[2]), x[1])))


def scanned(docs: DataFrame, text: str = "text", reach: int = REACH, keep_text: bool = True) -> DataFrame:
    """Adds a struct ``secrets`` to every row: a count for each strong kind, and the strong and all spans as text.

    A null or empty text has no spans.  Rows are scanned one by one, so
    repeated rows have equal results and an empty table stays empty.  The
    other columns come back unchanged.
    """

    def work(part: pa.RecordBatch) -> dict:
        out = {k: [] for k in ("n_assign", "n_access", "n_hex", "strong", "spans")}
        for i, hopeful in enumerate(possible(part["text"])):
            value = part["text"][i].as_py() if hopeful else ""
            strong = strong_spans(value)
            for kind, *_ in STRONG:
                out[f"n_{kind}"].append(sum(k == kind for *_, k in strong))
            out["strong"].append(listed(strong))
            out["spans"].append(listed(strong + linked_spans(value, strong, reach)) if strong else "")
        return out | {"row": part["row"]}

    at, row, restored = packed(docs, text, keep_text)
    rows = at.select(row, F.col(f"c{docs.columns.index(text)}").alias("text"))
    fields = ("n_assign", "n_access", "n_hex", "strong", "spans")
    schema = f"row {rows.schema['row'].dataType.simpleString()}, n_assign long, n_access long, n_hex long, strong string, spans string"
    return over_texts(rows, work, schema).select(*restored, F.struct(*fields).alias("secrets"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The secrets in every document: counts, a digest of those found by form alone, and all spans."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return scanned(docs, keep_text=False).select(
        "doc_id", "secrets.n_assign", "secrets.n_access", "secrets.n_hex", F.sha2("secrets.strong", 256).alias("base_sha256"), "secrets.spans"
    )
