"""Scoring texts with a weighted backoff automaton.

Recurring word sequences are states.  From a state, a known next word follows
an arc with its log-probability; any other word first takes the failure arc to
the state of the shorter history, at the cost of its weight.  All places of a
chunk of texts take these steps together.

Every word of the corpus has its count, and so has every pair and triple that
occurs ``least_count`` times or more.  These tables grow with the corpus, so
they are never sent around: each chunk of texts gets the counts of its own
words and sequences, and its automaton is built from those.  Sequences are told
apart by 64-bit hashes.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_engine.llm.staging import staged, staged_alone
from roster_engine.llm.words import LOWER, Words, mixed, over_texts, pick

END = "\n"  # no word holds a line feed
LEAST_COUNT = 2
DISCOUNT = 0.5
ORDER = 3
#: Sequences that one task counts, about.
TASK_SEQUENCES = 1 << 21
_LAST = np.uint64((1 << 64) - 1)  # the end comes after all words
_ODD = np.uint64(0x9E3779B97F4A7C15)


def held_out(key: str) -> bool:
    """One in seven documents, chosen by its key, is never learned from."""
    return zlib.crc32(key.encode()) % 7 == 2


def encoded(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per chunk of texts: their keys, their words as places in the chunk's own word list, and training counts.

    The word list is in the order of the words' hashes, the end last.
    """

    def work(part: pa.RecordBatch) -> dict:
        words = Words(part["text"], LOWER)
        coded = words.strings().dictionary_encode()
        order = np.argsort(Words(coded.dictionary).hashes(), kind="stable")
        place = np.argsort(order, kind="stable")
        names = coded.dictionary.take(pa.array(order)).to_pylist()
        codes = np.insert(place[coded.indices.to_numpy(zero_copy_only=False)], words.first[1:], len(names))
        held = np.array([k is not None and held_out(k) for k in part["name"].to_pylist()], bool)
        trained = np.bincount(codes[~np.repeat(held, words.count + 1)], minlength=len(names) + 1)
        one = lambda values, kind: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))
        return {
            "keys": pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part["key"]),
            "held": one(held, pa.bool_()),
            "lengths": one(words.count + 1, pa.int32()),
            "codes": [_packed(codes)],
            "words": one([*names, END], pa.string()),
            "trained": [_packed(trained)],
        }

    rows = pick(docs, key, text).toDF("key", "text").withColumn("name", F.col("key").cast("string"))
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"keys array<{kind}>, held array<boolean>, lengths array<int>, codes binary, words array<string>, trained binary"
    return over_texts(rows, work, schema).withColumn("chunk", F.monotonically_increasing_id())


class Automaton:
    """States for recurring histories.  Words are places in ``singles``, their counts; -1 is any other word.

    ``longer`` has the counts of pairs, triples and so on: as a dict, or as the
    columns of the sequences and an array.  ``given`` has, for the words and
    then for the rows of each of these but the last, the discounted counts of
    all next words, added up, where ``longer`` doesn't list them all.  A
    sequence with any next word is a state, and each known next word an arc.
    """

    def __init__(self, total: int, singles: list[int] | np.ndarray, longer: list, given: list[np.ndarray] | None = None):
        self.words = len(singles) + 1
        self.keys: list[np.ndarray] = []  # of each length from 2: the place of the history among those of its length, and the last word
        self.arcs: list[np.ndarray] = []
        self.fail: list[np.ndarray] = []  # of each length from 1; the last place is for unknown histories, which cost nothing to leave
        seen = np.append(np.asarray(singles, np.int64), 0)
        alone = np.log10((seen + 1) / total)
        mass = np.append(given[0], 0) if given else None
        for level, rows in enumerate(longer):
            columns, counts = rows if isinstance(rows, tuple) else (list(np.array(list(rows), np.int64).reshape(-1, level + 2).T), np.array(list(rows.values()), np.int64))
            history = self._place(columns[:-1])
            use = np.argsort(history * self.words + columns[-1])
            use = use[history[use] >= 0]
            columns, history, counts = [c[use] for c in columns], history[use], counts[use]
            if mass is None:
                mass = np.bincount(history, counts - DISCOUNT, len(seen))
            least = DISCOUNT / np.maximum(seen, 1)
            self.fail.append(np.where(mass > 0, np.log10(np.maximum(1 - mass / np.maximum(seen, 1), least)), 0))
            # An arc also has what the shorter history gives the word, so the probabilities of a state add up to one.
            back = self.fail[-1][history] + self.weights(columns[1:], alone[columns[-1]])
            self.arcs.append(np.log10((counts - DISCOUNT) / seen[history] + 10**back))
            self.keys.append(history * self.words + columns[-1])
            mass = np.append(given[level + 1][use], 0) if given and level + 1 < len(given) else None
            seen = np.append(counts, 0)

    def _next(self, level: int, history: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The place of each history with its next word among the sequences of that length, or -1."""
        wanted = np.where(history < 0, -1, history * self.words + word % self.words)
        keys = np.append(self.keys[level], -2)
        order = np.argsort(wanted)  # a search in order is much faster
        at = np.empty(len(wanted), np.int64)
        at[order] = np.searchsorted(keys[:-1], wanted[order])
        return np.where(keys[at] == wanted, at, -1)

    def _place(self, columns: list[np.ndarray]) -> np.ndarray:
        place = columns[0] % self.words
        for level, column in enumerate(columns[1:]):
            place = self._next(level, place, column)
        return place

    def weights(self, columns: list[np.ndarray], alone: np.ndarray) -> np.ndarray:
        """The log-probability of each word in the last column after those in the columns before; ``alone`` has it without these.

        From the shortest history to the longest: a known word has the weight
        of its arc, any other one that of the failure arc and what follows it.
        """
        for level in range(len(columns) - 1):
            history = self._place(columns[-level - 2 : -1])
            arc = self._next(level, history, columns[-1])
            alone = np.where(arc >= 0, np.append(self.arcs[level], 0)[arc], self.fail[level][history] + alone)
        return alone

    def running(self, words: np.ndarray, alone: np.ndarray, end: int) -> np.ndarray:
        """The log-probability of each word of texts that stand one after another, each with its end."""
        order = len(self.keys) + 1
        line = np.concatenate([np.full(order - 2, -1), [end], words]).astype(np.int64)
        return self.weights([line[i : i + len(words)] for i in range(order)], np.asarray(alone, float))

    def score(self, words: list[int], base: list[float], end: int) -> float:
        """The log-probability of a text: places of its words (-1: not listed), and each word's own log-probability."""
        return float(self.running(np.array(words, np.int64), base, end).sum())


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers from 0 in as few bytes each as the largest needs, all first bytes before all second ones, compressed."""
    narrow = values.astype(np.min_scalar_type(int(values.max(initial=0))))
    columns = narrow.view(np.uint8).reshape(-1, narrow.itemsize).T
    columns = np.ascontiguousarray(columns)
    return np.array([len(narrow), narrow.itemsize]).tobytes() + pa.compress(columns, "zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    size, width = np.frombuffer(data, np.int64, 2).tolist()
    columns = np.frombuffer(pa.decompress(data[16:], size * width, "zstd"), np.uint8).reshape(width, size)
    return np.ascontiguousarray(columns.T).view(f"u{width}").ravel().astype(np.int64)


def _steps(columns: list[np.ndarray]) -> list[bytes]:
    """Sorted sequences, a column for each place, as differences from the one before as long as all earlier places agree."""
    new = np.arange(len(columns[0])) == 0
    out = []
    for column in columns:
        step = np.where(new, column, np.diff(column, prepend=0))
        out.append(_packed(step))
        new = new | (step != 0)
    return out


def _from_steps(packed: list[bytes]) -> list[np.ndarray]:
    out, new = [], None
    for step in map(_unpacked, packed):
        new = np.arange(len(step)) == 0 if new is None else new
        total, start = np.cumsum(step), np.flatnonzero(new)
        out.append(total - np.repeat(total[start] - step[start], np.diff(start, append=len(step))))
        new = new | (step != 0)
    return out


def _keys(columns: list[np.ndarray]) -> np.ndarray:
    """One number for each sequence, in the order of the sequences."""
    key, size = columns[0], int(columns[0].max(initial=0)) + 1
    for column in columns[1:]:
        most = int(column.max(initial=0)) + 1
        if size * most >= 1 << 63:
            key = np.unique(key, return_inverse=True)[1]
            size = len(key)
        key, size = key * most + column, size * most
    return key


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place for each distinct key, in the order of the keys, and for every key its number among them."""
    order = np.argsort(keys)
    new = np.diff(keys[order], prepend=-1) != 0
    which = np.empty(len(keys), np.int64)
    which[order] = np.cumsum(new) - 1
    return order[new], which


def _by_bucket(bucket: np.ndarray) -> np.ndarray:
    """The order of the buckets, which keeps that inside each; small numbers sort faster."""
    return np.argsort(bucket.astype(np.min_scalar_type(int(bucket.max(initial=0)))), kind="stable")


def _range(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets are ranges of the hash."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _buckets(columns: list[np.ndarray], buckets: int) -> np.ndarray:
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes = mixed((hashes + column.astype(np.uint64) + np.uint64(1)) * _ODD)
    return _range(hashes, buckets)


def _spans(bucket: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """The buckets that are in use, and where each stands; ``bucket`` is sorted."""
    to, start = np.unique(bucket, return_index=True)
    return to, [slice(a, b) for a, b in zip(start, [*start[1:], len(bucket)])]


def _numbered(chunks: DataFrame) -> DataFrame:
    """The chunks with numbers for their words that are the same in all of them, and the words' counts in all texts.

    Frequent words have small numbers, which take less room.  A chunk's word
    list is put in the order of these.  ``new`` adds up to how many words were
    learned.
    """
    buckets = chunks.agg(F.coalesce(F.sum(F.size("words")), F.lit(0))).first()[0] // TASK_SEQUENCES + 1

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                names, trained = batch["words"][row].values, _unpacked(batch["trained"][row].as_py())
                to, spans = _spans(_range(np.append(Words(names.slice(0, len(names) - 1)).hashes(), _LAST), buckets))
                yield pa.RecordBatch.from_arrays([
                    pa.array(to),
                    pa.array(np.full(len(to), batch["chunk"][row].as_py(), np.int64)),
                    pa.ListArray.from_arrays(pa.array([x.start for x in spans] + [len(names)], pa.int32()), names),
                    pa.array([_packed(trained[x]) for x in spans], pa.binary()),
                ], ["bucket", "chunk", "words", "n"])

    def count(dealt: pa.Table) -> pa.Table:
        lists = dealt["words"].combine_chunks()
        ends = np.cumsum(lists.value_lengths().to_numpy())[:-1]
        coded = lists.flatten().dictionary_encode()
        which = coded.indices.to_numpy()
        total = np.bincount(which, np.concatenate([_unpacked(x.as_py()) for x in dealt["n"]]), len(coded.dictionary)).astype(np.int64)
        ids = np.argsort(np.argsort(-total, kind="stable"), kind="stable") * buckets + dealt["bucket"][0].as_py()
        new = np.zeros(len(dealt), np.int64)
        new[0] = np.count_nonzero(total)
        parts = {name: pa.array([_packed(x) for x in np.split(values[which], ends)], pa.binary()) for name, values in (("ids", ids), ("n", total))}
        return pa.table({"bucket": dealt["bucket"], "chunk": dealt["chunk"], **parts, "new": new})

    def renumber(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in range(len(batch)):
                parts = batch["parts"][row].as_py()
                ids, seen = (np.concatenate([_unpacked(x[name]) for x in parts]) for name in ("ids", "n"))
                order = np.argsort(ids)
                place = np.argsort(order)
                codes = place[_unpacked(batch["codes"][row].as_py())]
                trained = int(_unpacked(batch["trained"][row].as_py()).sum())
                out.append((_packed(codes), _packed(np.diff(ids[order], prepend=0)), _packed(seen[order]), int(place[-1]), len(codes), trained, sum(x["new"] for x in parts)))
            columns = [pa.array(x, kind) for x, kind in zip(zip(*out), [pa.binary()] * 3 + [pa.int64()] * 4)] if out else []
            if columns:
                yield pa.RecordBatch.from_arrays([*(batch[x] for x in ("chunk", "keys", "held", "lengths")), *columns], names)

    names = ["chunk", "keys", "held", "lengths", "codes", "ids", "seen", "end", "tokens", "trained", "new"]
    dealt = chunks.select("chunk", "words", "trained").mapInArrow(deal, "bucket long, chunk long, words array<string>, n binary")
    counted = dealt.groupBy("bucket").applyInArrow(count, "bucket long, chunk long, ids binary, n binary, new long")
    parts = counted.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("bucket", "ids", "n", "new"))).alias("parts"))
    kind = chunks.schema["keys"].dataType.simpleString()
    schema = f"chunk long, keys {kind}, held array<boolean>, lengths array<int>, codes binary, ids binary, seen binary, end long, tokens long, trained long, new long"
    return chunks.drop("words").join(parts, "chunk").mapInArrow(renumber, schema)


class _Chunk:
    """The words of a chunk, from an end before the first text on, since a text begins after an end."""

    def __init__(self, batch: pa.RecordBatch, row: int):
        self.end = batch["end"][row].as_py()
        self.codes = np.concatenate([[self.end], _unpacked(batch["codes"][row].as_py())])
        self.ids = np.cumsum(_unpacked(batch["ids"][row].as_py()))
        held = batch["held"][row].values.to_numpy(zero_copy_only=False)
        self.use = np.concatenate([[False], np.repeat(~held, batch["lengths"][row].values.to_numpy())])

    def sequences(self, length: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct word sequences without an end inside: bucket, a place where each begins, and training count.

        They are in the order of their buckets, and there in that of their words' numbers.
        """
        n = max(len(self.codes) - length + 1, 0)
        good = np.ones(n, bool)
        for i in range(1, length - 1):
            good &= self.codes[i : i + n] != self.end
        at = np.flatnonzero(good)
        first, which = _distinct(_keys([self.codes[at + i] for i in range(length)]))
        trained = np.bincount(which, self.use[at + length - 1], len(first)).astype(np.int64)
        first = at[first]
        bucket = _buckets(self.columns(first, length), buckets)
        order = _by_bucket(bucket)
        return bucket[order], first[order], trained[order]

    def columns(self, first: np.ndarray, length: int) -> list[np.ndarray]:
        return [self.ids[self.codes[first + i]] for i in range(length)]


_DEALT = "bucket long, chunk long, grams array<binary>, n binary, halves binary"


def _counted(chunks: DataFrame, longer: DataFrame | None, length: int, least: int, buckets: int) -> DataFrame:
    """For each chunk, the counts of its word sequences of ``length`` in all texts, by bucket.

    ``n`` is 0 if below ``least``.  ``halves`` is twice the sum of the
    discounted counts of all next words.  It comes from ``longer``, the result
    for the next length, where rows without a chunk have these sums.
    """

    def rows(bucket: np.ndarray, chunk: int | None, columns: list[np.ndarray], **values: np.ndarray) -> list[dict]:
        to, spans = _spans(bucket)
        return [
            {"bucket": int(b), "chunk": chunk, "grams": _steps([c[x] for c in columns])} | {name: _packed(v[x]) for name, v in values.items()}
            for b, x in zip(to, spans)
        ]

    kinds = pa.schema([("bucket", pa.int64()), ("chunk", pa.int64()), ("grams", pa.list_(pa.binary())), ("n", pa.binary()), ("halves", pa.binary())])

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                chunk = _Chunk(batch, row)
                bucket, first, trained = chunk.sequences(length, buckets)
                yield pa.RecordBatch.from_pylist(rows(bucket, batch["chunk"][row].as_py(), chunk.columns(first, length), n=trained), kinds)

    def count(dealt: pa.Table) -> pa.Table:
        parts = [_from_steps(x) for x in dealt["grams"].to_pylist()]
        size = [len(x[0]) for x in parts]
        columns = [np.concatenate(x) for x in zip(*parts)]
        first, which = _distinct(_keys(columns))
        total = {}
        for name in ("n", "halves"):
            values = [np.zeros(k, np.int64) if x is None else _unpacked(x) for x, k in zip(dealt[name].to_pylist(), size)]
            total[name] = np.bincount(which, np.concatenate(values), len(first)).astype(np.int64)
        total["n"][total["n"] < least] = 0
        ends = np.cumsum(size)
        out = [
            {"bucket": bucket, "chunk": chunk} | {name: _packed(total[name][which[end - k : end]]) for name in total}
            for bucket, chunk, end, k in zip(dealt["bucket"].to_pylist(), dealt["chunk"].to_pylist(), ends, size)
            if chunk is not None
        ]
        kept = np.flatnonzero(total["n"])
        if length > 1 and len(kept):
            heads = [c[first[kept]] for c in columns[:-1]]
            new = np.flatnonzero(np.any([np.diff(c, prepend=-1) != 0 for c in heads], axis=0))
            halves = np.add.reduceat(2 * (total["n"][kept] - DISCOUNT), new).astype(np.int64)
            heads = [c[new] for c in heads]
            bucket = _buckets(heads, buckets)
            order = _by_bucket(bucket)
            out += rows(bucket[order], None, [c[order] for c in heads], halves=halves[order])
        return pa.Table.from_pylist(out, kinds)

    dealt = chunks.select("chunk", "held", "lengths", "codes", "ids", "end").mapInArrow(deal, _DEALT)
    if longer is not None:
        dealt = dealt.union(longer.where("chunk IS NULL"))
    return staged(dealt.groupBy("bucket").applyInArrow(count, _DEALT), f"sequences-{length}")


def _automaton(chunk: _Chunk, total: int, seen: np.ndarray, found: list[dict], buckets: int) -> Automaton:
    """The automaton of what a chunk holds; ``found`` has the counts of its sequences, by length and bucket."""
    longer, given = [], []
    for length in range(1, ORDER + 1):
        first = chunk.sequences(length, buckets)[1]
        n, halves = (np.concatenate([np.zeros(0, np.int64), *[_unpacked(x[name]) for x in found if x["length"] == length]]) for name in ("n", "halves"))
        if length == 1:
            given.append(np.zeros(len(seen)))
            given[0][chunk.codes[first]] = halves / 2
            continue
        use = np.flatnonzero(n)
        longer.append(([chunk.codes[first[use] + i] for i in range(length)], n[use]))
        if length < ORDER:
            given.append(halves[use] / 2)
    return Automaton(total, seen, longer, given)


def scored(docs: DataFrame, key: str = "doc_id", text: str = "text", least_count: int = LEAST_COUNT) -> DataFrame:
    """One row per document: key, held_out, n_tokens, n_known, train_tokens, base_score and score.

    Tokens are lower-cased words and one end.  ``base_score`` takes words one
    by one, with one added to every count; ``score`` is the automaton's.  Both
    are log10 probabilities.  A null or empty text is an end alone.  Rows
    without a key are learned from.  Repeated rows are each scored, and count
    each.  If nothing is learned from, every token is unknown.
    """
    chunks = staged_alone(docs.sparkSession, lambda: _numbered(staged(encoded(docs, key, text), "chunks")), "numbered")
    tokens, total, distinct = chunks.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "trained", "new")]).first()
    mass = total + distinct + 1
    buckets = tokens // TASK_SEQUENCES + 1
    counted, found = None, []
    for length in range(ORDER, 0, -1):
        counted = _counted(chunks, counted, length, least_count, buckets)
        found.append(counted.where("chunk IS NOT NULL").select("chunk", F.struct(F.lit(length).alias("length"), "bucket", "n", "halves").alias("x")))
    found = reduce(DataFrame.union, found).groupBy("chunk").agg(F.sort_array(F.collect_list("x")).alias("found"))
    kind = docs.schema[key].dataType.simpleString()
    names = ("key", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                chunk = _Chunk(batch, row)
                seen = _unpacked(batch["seen"][row].as_py())
                codes = chunk.codes[1:]
                lengths = batch["lengths"][row].values.to_numpy()
                model = _automaton(chunk, mass, seen, batch["found"][row].as_py(), buckets)
                alone = np.log10((seen + 1) / mass)
                first = np.concatenate([[0], np.cumsum(lengths)])
                base = alone[codes]
                scores = np.add.reduceat(model.running(codes, base, chunk.end), first[:-1])
                known_words = np.add.reduceat((seen > 0)[codes].astype(np.int64), first[:-1])
                columns = [batch["keys"][row].values, batch["held"][row].values, pa.array(lengths, pa.int64()), pa.array(known_words)]
                columns += [pa.array(np.full(len(lengths), total, np.int64)), pa.array(np.add.reduceat(base, first[:-1])), pa.array(scores, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, list(names))

    wanted = chunks.select("chunk", "keys", "held", "lengths", "codes", "ids", "seen", "end").join(found, "chunk")
    schema = f"key {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return wanted.mapInArrow(score, schema).withColumnRenamed("key", key)


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every document is under a model of the other six sevenths, and word by word."""
    return scored(spark.read.parquet(f"{sf_dir}/documents.parquet"))
