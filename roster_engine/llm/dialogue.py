"""Transcripts to chat turns, with a hidden Markov model over lines.

Markers such as ``User:`` or ``### Assistant`` come in many forms, and some
are missing.  So each line is seen as a symbol made of its marker, length and
last character, and the hidden state is who speaks and whether a turn begins.
Counts from labelled transcripts give the probabilities, and the Viterbi
algorithm finds the likeliest speakers of a whole transcript.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roster_engine.llm.words import over_texts, pick

ROLES = ("system", "user", "assistant")
STATES = 2 * len(ROLES)  # a role's first line, then its further lines
MARKER = re.compile(r"^\s*(?:#+\s*|\*\*|<\|?|\[)?([A-Za-z]+)(?:\*\*|\|?>|\])?\s*(?::|$)\s*")
SPEAKERS = {
    "system": 1, "instructions": 1,
    "user": 2, "human": 2, "customer": 2, "question": 2, "q": 2,
    "assistant": 3, "ai": 3, "bot": 3, "agent": 3, "answer": 3, "a": 3,
}
SYMBOLS = 4 * 3 * 2


def symbol(line: str) -> int:
    """What the model sees of a line."""
    marker = MARKER.match(line)
    speaker = SPEAKERS.get(marker[1].lower(), 0) if marker else 0
    return (speaker * 3 + (len(line) > 60) + (len(line) > 200)) * 2 + line.rstrip().endswith("?")


def learned(labelled: DataFrame) -> np.ndarray:
    """Log-probabilities from transcripts (``text``) whose ``turns`` say at which line (``line``) which ``role`` begins.

    The first STATES rows are for the state before, then one row for the start;
    columns are the next state, then a state's symbols.  Every count has one
    added, so nothing is impossible.  At most that table reaches the driver.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((STATES + 1, STATES + SYMBOLS), np.int64)
        for batch in batches:
            for text, turns in zip(batch["text"].to_pylist(), batch["turns"].to_pylist()):
                begins = {t["line"]: ROLES.index(t["role"]) for t in turns or [] if t["role"] in ROLES}
                role, before = 1, STATES
                for i, line in enumerate((text or "").split("\n")):
                    role = begins.get(i, role)
                    state = 2 * role + (i not in begins)
                    total[before, state] += 1
                    total[state, STATES + symbol(line)] += 1
                    before = state
        row, column = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(column), pa.array(total[row, column])], ["before", "next", "n"])

    counts = pick(labelled, "text", "turns").mapInArrow(count, "before long, next long, n long")
    table = np.ones((STATES + 1, STATES + SYMBOLS))
    for before, after, n in counts.groupBy("before", "next").agg(F.sum("n")).collect():
        table[before, after] += n
    return np.log(np.hstack([x / x.sum(1, keepdims=True) for x in (table[:, :STATES], table[:, STATES:])]))


def speakers(lines: list[str], model: np.ndarray) -> list[int]:
    """The likeliest state of every line."""
    moves, sees = model[:STATES, :STATES], model[:STATES, STATES:]
    score = model[STATES, :STATES] + sees[:, symbol(lines[0])]
    back = []
    for line in lines[1:]:
        ways = score[:, None] + moves
        back.append(ways.argmax(0))
        score = ways.max(0) + sees[:, symbol(line)]
    path = [int(score.argmax())]
    for step in reversed(back):
        path.append(int(step[path[-1]]))
    return path[::-1]


def turns(text: str | None, model: np.ndarray) -> list[dict[str, str]]:
    """The turns of a transcript, without their markers."""
    if not (text or "").strip():
        return []
    out: list[dict[str, str]] = []
    lines = text.split("\n")
    for line, state in zip(lines, speakers(lines, model)):
        role = ROLES[state // 2]
        if state % 2 == 0 or not out or out[-1]["role"] != role:
            marker = MARKER.match(line)
            known = marker and marker[1].lower() in SPEAKERS
            out.append({"role": role, "text": line[marker.end() :] if known else line})
        else:
            out[-1]["text"] += "\n" + line
    return out


def parsed(transcripts: DataFrame, model: np.ndarray, key: str = "conv_id", text: str = "text") -> DataFrame:
    """One row per transcript: ``key``, its ``turns`` (role, text) and ``chat``, the same in one canonical form.

    A null or blank transcript has no turns and an empty ``chat``.  Repeated
    rows have equal results, and an empty table stays empty.
    """

    def work(part: pa.RecordBatch) -> dict:
        found = [turns(x, model) for x in part["text"].to_pylist()]
        chats = ["".join(f"<|{t['role']}|>\n{t['text'].strip()}\n" for t in x) for x in found]
        return {"key": part["key"], "turns": found, "chat": chats}

    rows = pick(transcripts, key, text).toDF("key", "text")
    kind = rows.schema["key"].dataType.simpleString()
    return over_texts(rows, work, f"key {kind}, turns array<struct<role:string,text:string>>, chat string").withColumnRenamed("key", key)
