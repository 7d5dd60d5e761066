"""Token ids as Parquet list columns, in document order.

Each row is one document: its ids, and their place in the whole sequence of
ids.  Rows are sorted by document, and row groups and pages are small, so a
reader that wants a few documents, or only the counts, skips everything else:
Parquet's page indexes hold the least and greatest document of every page.
Ids are dictionary-encoded (about 16 bits each) and the ascending columns fall
back to delta encoding.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roster_engine.llm.words import Words, per_text, pick, slices, text_bytes
from roster_engine.session import new_run_dir

FILE_FORMAT = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
}
VOCABULARY = "byte_bpe_50k.json"
KEPT_PIECES = 200_000
#: Bytes of text that are encoded at once.  The more, the fewer words are looked up again.
SLICE_BYTES = 16 << 20
#: Bytes of text whose words are found, and whose ids are put together, at once.  Their arrays take many times that.
PART_BYTES = 1 << 20
#: Pieces that are encoded as one text.
JOINED_PIECES = 2000
_SPACE_BYTES = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
#: Bytes that are a character of their own and not white space.
_PRINTED = (np.arange(256) > 32) & (np.arange(256) < 128)


class PieceEncoder:
    """Encodes texts word by word and remembers the ids of words seen before.

    A byte-level vocabulary never joins a space to the word before it, so a
    text can be cut where a word ends, and equal pieces have equal ids.  The
    one exception is a piece that ends in white space beyond ASCII, since runs
    of white space belong together: texts with such a piece are encoded whole.
    Only pieces that a slice of texts has twice are remembered.  After KEPT_PIECES
    of them, those not seen since the last time are forgotten.
    """

    _loaded: dict[str, PieceEncoder] = {}

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        # A byte-level vocabulary writes each byte as one character.
        self.bytes_of = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.bytes_of[list(vocabulary.values())] = list(map(len, vocabulary))
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    @classmethod
    def of(cls, path: str) -> PieceEncoder:
        """The encoder of this process, which outlives a task where Spark uses its workers again."""
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def whole(self, texts: list[str]) -> list[bytes]:
        return [array("i", x.ids).tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def joined(self, pieces: list[str], size: np.ndarray) -> Iterator[bytes]:
        """The ids of pieces of ``size`` bytes that begin with a space and end in a word.

        Many are encoded as one text, which is cut where the bytes of the ids reach a piece's end.
        """
        for at in range(0, len(pieces), JOINED_PIECES):
            part = pieces[at : at + JOINED_PIECES]
            ids = np.frombuffer(self.whole(["".join(part)])[0], np.int32)
            reached = np.cumsum(self.bytes_of[ids])
            ends = np.cumsum(size[at : at + JOINED_PIECES])
            last = np.searchsorted(reached, ends)
            if reached[-1] != ends[-1] or (reached[last] != ends).any():
                yield from self.whole(part)
                continue
            data, cuts = ids.tobytes(), [0, *((last + 1) * 4).tolist()]
            yield from (data[a:b] for a, b in zip(cuts, cuts[1:]))

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For a few texts at a time, in order: all their ids, each text's followed by ``end_id``; and how many each text has."""
        data, offsets = text_bytes(texts)
        bounds = _bounds(offsets)
        cut = np.concatenate([offsets[a] + _cuts(texts[a:b]) for a, b in bounds])
        raw = pa.Array.from_buffers(pa.large_string(), len(cut), [None, pa.py_buffer(np.concatenate([[0], cut])), pa.py_buffer(data)])
        coded = raw.dictionary_encode()
        first = np.searchsorted(cut, offsets, "right")  # piece of each text
        del raw, cut
        which = coded.indices.to_numpy()
        found, risky = self._found(coded.dictionary, which)
        size = np.fromiter(map(len, found), np.int64, len(found)) // 4
        pool, start = np.frombuffer(b"".join(found), np.int32), np.cumsum(size) - size
        del found, coded
        for a, b in bounds:
            part = which[first[a] : first[b]]
            ids, count = _gathered(pool, start[part], size[part]), per_text(size[part], first[a : b + 1] - first[a])
            if (again := risky[part]).any():
                text_of = np.searchsorted(first[a : b + 1] - first[a], np.flatnonzero(again), "right") - 1
                ids, count = self._again(texts[a:b], ids, count, np.unique(text_of))
            yield np.insert(ids, np.cumsum(count), end_id), count + 1

    def _found(self, distinct: pa.Array, which: np.ndarray) -> tuple[list[bytes], np.ndarray]:
        """The ids of each distinct piece, and whether it ends in white space beyond ASCII; ``which`` tells how often it occurs."""
        pieces = distinct.to_numpy(zero_copy_only=False).tolist()
        data, ends = text_bytes(distinct)
        spaced = np.zeros(len(pieces), bool)  # ends in white space
        for i in np.flatnonzero(~_PRINTED[data[ends[1:] - 1]]):
            spaced[i] = pieces[i][-1].isspace()
        if len(self.known) > KEPT_PIECES:
            self.known, self.older = {}, self.known
        found = list(map(self.known.get, pieces))
        if missing := [i for i, x in enumerate(found) if x is None]:
            for i in missing:
                found[i] = self.older.get(pieces[i])
            new = np.array([i for i in missing if found[i] is None], np.int64)
            follows = _SPACE_BYTES[data[ends[new]]] & ~spaced[new]
            alone, rest = new[~follows].tolist(), new[follows].tolist()
            coded_rest = self.joined([pieces[i] for i in rest], np.diff(ends)[rest])
            for i, ids in chain(zip(alone, self.whole([pieces[i] for i in alone])), zip(rest, coded_rest)):
                found[i] = ids
            often = np.bincount(which)[missing] > 1
            self.known.update((pieces[i], found[i]) for i in np.array(missing)[often].tolist())
        return found, spaced & ~_SPACE_BYTES[data[ends[1:] - 1]]

    def _again(self, texts: pa.Array, ids: np.ndarray, count: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parts = np.split(ids, np.cumsum(count)[:-1])
        for i, new in zip(which, self.whole([texts[int(i)].as_py() for i in which]), strict=True):
            parts[i] = np.frombuffer(new, np.int32)
        return np.concatenate(parts), np.array([len(x) for x in parts], np.int64)


def _bounds(offsets: np.ndarray) -> list[tuple[int, int]]:
    """First and end of groups of texts with about PART_BYTES; a longer text is alone."""
    at = [0]
    while at[-1] < len(offsets) - 1:
        at.append(max(at[-1] + 1, int(np.searchsorted(offsets, offsets[at[-1]] + PART_BYTES, "right")) - 1))
    return list(zip(at, at[1:]))


def _cuts(texts: pa.Array) -> np.ndarray:
    """Where pieces end: at the end of a word, or of the text after its last word."""
    words = Words(texts)
    cut, full = words.end, words.count > 0
    cut[words.first[1:][full] - 1] = words.offsets[1:][full]
    blank = ~full & (np.diff(words.offsets) > 0)
    return np.sort(np.concatenate([cut, words.offsets[1:][blank]])) if blank.any() else cut


def _gathered(pool: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The given spans of ``pool``, one after the other."""
    shift = start - (np.cumsum(size) - size)
    return pool[np.repeat(shift, size) + np.arange(int(size.sum()))]


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, key: str = "doc_id", text: str = "text") -> None:
    """Encodes every whole text and writes the ids to ``path``, in ascending order of ``key``.

    A null or empty text has ``end_id`` alone.  Rows without a key come first.
    Repeated keys stay apart, each with its own ids, in the order of a hash of
    their texts.  An empty table gives an empty table.  Other columns are left
    out, whatever their names.
    """
    rows = pick(docs, key, text).toDF("key", "text")
    rows = rows.repartitionByRange("key", F.xxhash64("text")).sortWithinPartitions("key", F.xxhash64("text"))
    key_type = rows.schema["key"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, total = PieceEncoder.of(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in slices(batch, SLICE_BYTES):
                at = 0
                for ids, count in encoder.encode(rows["text"], end_id):
                    ends = np.cumsum(count)
                    lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids, pa.int32()))
                    columns = [rows["key"][at : at + len(count)], pa.array(np.full(len(count), part, np.int32)), pa.array(total + ends - count), pa.array(count), lists]
                    yield pa.RecordBatch.from_arrays(columns, ["key", "part", "start_in_part", "n_tokens", "ids"])
                    at, total = at + len(count), total + int(ends[-1])

    schema = f"key {key_type}, part int, start_in_part long, n_tokens long, ids array<int>"
    rows.mapInArrow(run, schema).write.options(**FILE_FORMAT).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The written rows: ``key``, ``start`` (ids before it in the whole sequence), ``n_tokens`` and ``ids``.

    Only the columns that are used are read, and a condition on ``key`` skips
    the pages without it.  ``start`` needs one total for each written part;
    those few rows go to every task, so that the ids aren't shuffled.
    """
    rows = spark.read.parquet(path)
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return rows.join(F.broadcast(before), "part").select("key", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replaces ``ids`` by ``ids_crc32``: of the ids as little-endian unsigned 32-bit integers."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["ids"]
            at = lists.offsets.to_numpy().astype(np.int64) * 4
            data = memoryview(np.ascontiguousarray(lists.values.to_numpy(), "<i4")).cast("B")
            sums = [zlib.crc32(data[a:b]) for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("key", "start", "n_tokens")), pa.array(sums, pa.int64())], ["key", "start", "n_tokens", "ids_crc32"])

    key_type = tokens.schema["key"].dataType.simpleString()
    return tokens.mapInArrow(run, f"key {key_type}, start long, n_tokens long, ids_crc32 long")


def token_index(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Writes the table's ids to the shared folder, reads the files back and returns where each document lies."""
    path = new_run_dir(docs.sparkSession, "tokens")
    write_tokens(docs, path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return with_checksums(read_tokens(docs.sparkSession, path)).withColumnRenamed("key", "doc_id")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document's token ids lie in the written sequence, and their checksum."""
    return token_index(spark.read.parquet(f"{sf_dir}/documents.parquet"))
