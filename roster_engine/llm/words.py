"""Words of Arrow text columns, found and hashed with NumPy.

A task sees its texts as one byte array.  Words are runs of bytes that a
256-entry table does not map to a space, so splitting, lower-casing and
hashing cost a few vector operations per byte and no Python object per word.
Nothing here holds more than one slice of a batch at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 21
_SPACE = 32
_MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so that powers of it stay invertible


def _table(lower: bool, letters_only: bool) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[9:14] = _SPACE
    if lower:
        table[65:91] += 32
    if letters_only:
        kept = np.zeros(256, bool)
        kept[48:58] = kept[65:91] = kept[97:123] = kept[128:] = True
        table[~kept] = _SPACE
    return table


PLAIN = _table(lower=False, letters_only=False)
LOWER = _table(lower=True, letters_only=False)
LETTERS = _table(lower=True, letters_only=True)
#: With this table the "words" are lines: a line feed parts them and a space doesn't.
LINES = np.arange(256, dtype=np.uint8)
LINES[[10, 32]] = 32, 10

_BYTE_HASHES = np.random.Generator(np.random.PCG64(20240229)).integers(0, 1 << 64, (64, 256), np.uint64).ravel()


def pick(df: DataFrame, *names: str) -> DataFrame:
    """The named columns only, by exact name, whatever other columns are called."""
    at = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    return at.select(*[F.col(f"c{df.columns.index(n)}").alias(n) for n in names])


def packed(docs: DataFrame, text: str, keep_text: bool) -> tuple[DataFrame, Column, list[Column]]:
    """The table with columns c0, c1, ...; a struct ``row`` of them; and what takes the old columns out of it again.

    Column names that clash, or that an operator uses itself, so do no harm.
    ``keep_text=False`` leaves the text out, for callers that only want results.
    """
    at = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    kept = [(c, n) for c, n in zip(at.columns, docs.columns) if keep_text or n != text]
    return at, F.struct(*[c for c, _ in kept]).alias("row"), [F.col(f"row.{c}").alias(n) for c, n in kept]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each text begins, with the end last; a null is an empty text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def slices(batch: pa.RecordBatch, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of the batch whose texts hold about ``size`` bytes; a longer text comes alone and whole."""
    _, offsets = text_bytes(batch["text"])
    at = 0
    while at < len(batch):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def over_texts(rows: DataFrame, work: Callable[[pa.RecordBatch], dict | None], schema: str) -> DataFrame:
    """Runs ``work`` on every slice of every batch of ``rows``; it returns the columns of ``schema``."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    target = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                if (out := work(part)) is not None:
                    yield pa.RecordBatch.from_arrays([_as(out[f.name], f.type) for f in target], schema=target)

    return rows.mapInArrow(run, schema)


def _as(values, kind: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


class Words:
    """The words of some texts: byte positions, and per text how many there are."""

    def __init__(self, texts: pa.Array, table: np.ndarray = PLAIN):
        self.raw, self.offsets = text_bytes(texts)
        self.data = table[self.raw]
        inside = self.data != _SPACE
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        full = self.offsets[1:] > self.offsets[:-1]
        first, last = self.offsets[:-1][full], self.offsets[1:][full] - 1
        begins[first], ends[last] = inside[first], inside[last]
        self.inside = inside
        self.begin = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.begin, self.offsets)  # of each text, among all words
        self.count = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.begin)

    def text_of(self) -> np.ndarray:
        """For each word, the place of its text."""
        return np.repeat(np.arange(len(self.count)), self.count)

    def left(self) -> np.ndarray:
        """For each word, how many words its text has from there on."""
        return np.repeat(self.first[1:], self.count) - np.arange(len(self))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        if not len(self):
            return np.zeros(0, np.uint64)
        size = self.end - self.begin
        at = np.flatnonzero(self.inside)
        start = np.cumsum(size) - size
        place = np.arange(len(at)) - np.repeat(start, size)
        values = _BYTE_HASHES[((place & 63) << 8) | self.data[at]]
        if (longest := int(size.max())) > 64:
            values = values * _powers(longest // 64 + 1)[place >> 6]
        return mixed(np.add.reduceat(values, start))

    def strings(self) -> pa.Array:
        """The words themselves."""
        size = self.end - self.begin
        offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
        data = self.data[self.inside]
        return pa.Array.from_buffers(pa.large_string(), len(self), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` from each place of ``first`` to the next."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[first[1:]] - total[first[:-1]]


def covered(begin: np.ndarray, length: np.ndarray | int, n: int) -> np.ndarray:
    """Which of ``n`` places lie in a span that starts at one of ``begin``."""
    marks = np.bincount(begin, minlength=n + 1)[: n + 1] - np.bincount(begin + length, minlength=n + 1)[: n + 1]
    return np.cumsum(marks)[:n] > 0


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[1], np.full(n, _MULTIPLIER, np.uint64)]).astype(np.uint64))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every bit over all others, so that order by hash is as good as random."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return h ^ (h >> np.uint64(29))


def runs_hash(h: np.ndarray, k: int) -> np.ndarray:
    """For each place but the last k - 1, a hash of the k values from there on, in their order."""
    if len(h) < k:
        return np.zeros(0, np.uint64)
    out, done, part, size = None, 0, h, 1
    while True:
        if k & size:
            out = part if out is None else _joined(out, done, part, size)
            done += size
        if done == k:
            return mixed(out[: len(h) - k + 1] + np.uint64(k))
        part, size = _joined(part, size, part, size), 2 * size


def _joined(a: np.ndarray, a_size: int, b: np.ndarray, b_size: int) -> np.ndarray:
    n = min(len(a), len(b) - a_size)
    return a[:n] * np.uint64(pow(_MULTIPLIER, b_size, 1 << 64)) + b[a_size : a_size + n]


def signed(h: np.ndarray) -> np.ndarray:
    return h.view(np.int64)
