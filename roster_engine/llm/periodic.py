"""Finding and collapsing stretches of text that repeat with a period, such as a looping generator leaves.

A *run* is a stretch of words with a smallest period ``q``: words ``q`` apart
are equal.  It holds at least ``times`` periods and ``least`` words, and no
neighbouring word could join it.

Periods below ``SHORT`` are found by comparing all words with those at each
such distance.  For longer ones there is a scale for every growth by two
fifths.  A scale hashes phrases as long as its longest period and keeps those
that are the least of some window.  Inside a run, windows a period apart hold
the same phrases, so their least ones repeat at just that distance: a phrase of
a period or more can't recur sooner.  Each such pair is a seed, which grows to
both sides word by word.  So no run is missed, and the work per word grows with
the logarithm of the text's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roster_engine.llm.words import Words, covered, mixed, over_texts, packed, runs_hash

LEAST = 24
TIMES = 3
#: Periods from here on are found by seeds.
SHORT = 16

Run = tuple[int, int, int]  # start, length, period


def _over_windows(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each window of ``size`` values, by windows of twice the size each time."""
    if len(values) < size:
        return values[:0]
    done = 1
    while done < size:
        step = min(done, size - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def _first_break(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """The first place from ``at`` on, going by ``step`` of 1 or -1, whose word differs from the one ``lag`` later."""
    size, last = 64, len(words) - lag
    while 0 <= at < last:
        a, b = (at, min(last, at + size)) if step > 0 else (max(0, at - size + 1), at + 1)
        differ = np.flatnonzero(words[a:b] != words[a + lag : b + lag])
        if len(differ):
            return a + int(differ[0 if step > 0 else -1])
        at, size = b if step > 0 else a - 1, size * 2
    return at


def _seeds(words: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of equal least phrases at distances from ``low`` to ``high - 1``: the first one's place, and the distance."""
    phrase = high - 1
    window = 2 * low - phrase + 1
    hashes = runs_hash(words, phrase)
    least = _over_windows(hashes, window, np.minimum)
    if not len(least):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edge = np.zeros(window - 1, np.uint64)
    chosen = np.flatnonzero(_over_windows(np.concatenate([edge, least, edge]), window, np.maximum) == hashes)
    chosen = chosen[np.argsort(hashes[chosen], kind="stable")]
    lag = np.diff(chosen)
    paired = (hashes[chosen[1:]] == hashes[chosen[:-1]]) & (lag >= low) & (lag < high)
    return chosen[:-1][paired], lag[paired]


def _stretches(words: np.ndarray, sizes: np.ndarray, least: int, times: int) -> Iterator[Run]:
    """Every stretch that keeps some distance's period for long enough; the period may not be its smallest."""
    for lag in range(1, min(SHORT, len(words))):
        same = np.flatnonzero(words[:-lag] == words[lag:])
        parts = np.flatnonzero(np.diff(same) > 1)
        begin, end = np.concatenate([[0], parts + 1]), np.concatenate([parts, [len(same) - 1]])
        for k in np.flatnonzero(end - begin + 1 + lag >= max(least, times * lag)) if len(same) else ():
            yield int(same[begin[k]]), int(end[k] - begin[k]) + 1 + lag, lag
    low, place = SHORT, np.arange(len(words))
    while times * low <= (longest := int(sizes.max(initial=0))):
        high = low * 7 // 5 + 1
        # Texts too short for this scale and all later ones are left out.  A text's size counts the mark behind it.
        kept = np.repeat(sizes > times * low, sizes)
        if not kept.all():
            words, place, sizes = words[kept], place[kept], sizes[sizes > times * low]
        done = (0, 0)
        starts, lags = _seeds(words, low, high)
        for k in np.lexsort((starts, lags)):
            at, lag = int(starts[k]), int(lags[k])
            if lag == done[0] and at < done[1]:
                continue
            begin, end = _first_break(words, at, lag, -1) + 1, _first_break(words, at, lag, 1)
            done = (lag, end)
            if end - begin + lag >= max(least, times * lag):
                yield int(place[begin]), end - begin + lag, lag
        low = high
        if longest < times * low:
            break


def _is_smallest(words: np.ndarray, start: int, period: int) -> bool:
    """Whether no part of the period repeats to fill it; a smaller period of a run always divides it."""
    left, factor = period, 2
    while left > 1:
        if left % factor:
            factor = factor + 1 if factor * factor <= left else left
            continue
        part = period // factor
        if (words[start : start + period] == words[start + part : start + part + period]).all():
            return False
        while left % factor == 0:
            left //= factor
    return True


def runs_of(words: Words, least: int = LEAST, times: int = TIMES) -> list[tuple[int, Run]]:
    """Every run of some texts: its text's place and the run, in order of text, start and period."""
    n = len(words.count)
    # A mark that occurs once stands behind each text, so that no run goes on into the next one.
    hashes = np.zeros(len(words) + n, np.uint64)
    ends = words.first[1:] + np.arange(n)
    hashes[np.delete(np.arange(len(hashes)), ends)] = words.hashes()
    hashes[ends] = mixed(np.arange(1, n + 1, dtype=np.uint64) << np.uint64(20))
    found = []
    for start, length, period in _stretches(hashes, words.count + 1, least, times):
        if _is_smallest(hashes, start, period):
            text = int(np.searchsorted(ends, start))
            found.append((text, (start - text - int(words.first[text]), length, period)))
    return sorted(found, key=lambda x: (x[0], x[1][0], x[1][2]))


def joined(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    size = (words.end - words.begin)[kept]
    total = np.concatenate([[0], np.cumsum(size + 1)])
    data = np.full(total[-1], 32, np.uint8)
    place = np.arange(int(size.sum())) + np.repeat(np.arange(len(size)), size)
    data[place] = words.raw[words.inside & np.repeat(*_spread(words, kept))] if len(size) else data[:0]
    per_text = np.add.reduceat(np.append(kept, False), words.first[:-1]) * (words.count > 0)
    first = np.concatenate([[0], np.cumsum(per_text)])
    last = total[first[1:]][per_text > 0] - 1
    data = np.delete(data, last)
    offsets = total[first] - np.concatenate([[0], np.cumsum(per_text > 0)])
    return pa.Array.from_buffers(pa.large_string(), len(per_text), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])


def _spread(words: Words, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``kept`` for each word and how many bytes it speaks for: up to the next word, with those before the first."""
    bounds = np.concatenate([[0], words.begin[1:], [len(words.raw)]])
    return kept, np.diff(bounds)


def collapsed(docs: DataFrame, text: str = "text", least: int = LEAST, times: int = TIMES, keep_text: bool = True) -> DataFrame:
    """Adds a struct ``periodic`` to every row: ``n_words``, ``runs`` and ``text``.

    ``runs`` lists start, length and period of every run in words, by start and
    then period.  ``text`` has the words that are left when each run keeps only
    its first period, joined by one space; where runs overlap, a word goes if
    any run drops it.

    A null or empty text has no words, no runs and an empty ``text``.  Rows are
    judged one by one, so repeated rows have equal results and an empty table
    stays empty.  The other columns come back unchanged.
    """
    if times < 3:
        raise ValueError("a run must hold at least three periods")

    def work(part: pa.RecordBatch) -> dict:
        words = Words(part["text"])
        runs = runs_of(words, least, times)
        lists = {k: [[] for _ in range(len(part))] for k in ("start", "length", "period")}
        for at, run in runs:
            for name, value in zip(lists, run):
                lists[name][at].append(value)
        first = np.array([words.first[at] + start + period for at, (start, _, period) in runs], np.int64)
        size = np.array([length - period for _, (_, length, period) in runs], np.int64)
        kept = ~covered(first, size, len(words)) if runs else np.ones(len(words), bool)
        return lists | {"row": part["row"], "n_words": words.count, "text": joined(words, kept)}

    at, row, restored = packed(docs, text, keep_text)
    rows = at.select(row, F.col(f"c{docs.columns.index(text)}").alias("text"))
    lists = "start array<long>, length array<long>, period array<long>"
    found = over_texts(rows, work, f"row {rows.schema['row'].dataType.simpleString()}, n_words long, {lists}, text string")
    return found.select(*restored, F.struct("n_words", F.arrays_zip("start", "length", "period").alias("runs"), "text").alias("periodic"))


def run_digests(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: how many runs it has, the one with the most periods, and digests of all runs and the text left.

    Of runs with equally many periods, the first counts, then the one with the smaller period.
    """
    found = collapsed(docs, text, keep_text=False).select(key, "periodic.*")
    # Periods in a run are compared as fractions: a / b > c / d just if a * d > c * b.
    better = "x.length * best.period > best.length * x.period"
    best = F.expr(f"aggregate(runs, get(runs, 0), (best, x) -> if({better}, x, best))")
    lines = F.expr("array_join(transform(runs, x -> concat(x.start, ',', x.length, ',', x.period, '\n')), '')")
    rows = found.select(key, "runs", "text", best.alias("best"), lines.alias("lines"))
    return rows.select(
        key, F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )
