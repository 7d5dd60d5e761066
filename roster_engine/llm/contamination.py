"""Benchmark decontamination by winnowing.

Every stretch of ``span`` words is known by the least hash among the shorter
word runs inside it.  Equal stretches have equal least hashes, so joining
texts and benchmark on those fingerprints misses no shared stretch; a hash of
the whole stretch then extends each hit to all its words.

Before the join, texts look their fingerprints up in a bit table of the
benchmark's.  Its size is fixed, so it may be sent to every task; with a very
large benchmark it only lets more through.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_engine.llm.staging import staged
from roster_engine.llm.words import LETTERS, Words, over_texts, packed, pick, runs_hash, signed

TABLE_BITS = 1 << 24
SPAN = 10
_HITS = "array<struct<fingerprint:long,stretch:long,start:int,length:int>>"


def stretches(words: Words, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All stretches of ``span`` words inside one text: where each starts, its fingerprint and its own hash."""
    h = words.hashes()
    run = (span + 1) // 2
    runs = runs_hash(h, run)
    whole = runs_hash(h, span)
    least = runs[: len(whole)].copy()
    for shift in range(1, span - run + 1):
        np.minimum(least, runs[shift : shift + len(whole)], out=least)
    at = np.flatnonzero(words.left()[: len(whole)] >= span)
    return at, least[at], whole[at]


def item_stretches(items: DataFrame, span: int, key: str = "item_id", text: str = "text") -> DataFrame:
    """The stretches of every benchmark item; an item of fewer than ``span`` words is one stretch."""

    def work(part: pa.RecordBatch) -> dict:
        words = Words(part["text"], LETTERS)
        lengths = np.minimum(words.count, span)
        found = []
        for length in np.unique(lengths[lengths > 0]):
            at, fingerprint, whole = stretches(words, int(length))
            of = words.text_of()[at]
            fits = lengths[of] == length
            found.append((of[fits], fingerprint[fits], whole[fits], np.full(int(fits.sum()), length)))
        of, fingerprint, whole, length = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), *[np.zeros(0, np.uint64)] * 2, np.zeros(0, np.int64))
        return {"item": part["key"].take(pa.array(of)), "fingerprint": signed(fingerprint), "stretch": signed(whole), "length": length}

    rows = pick(items, key, text).toDF("key", "text").withColumn("key", F.col("key").cast("string"))
    return over_texts(rows, work, "item string, fingerprint long, stretch long, length int").distinct()


def _bit_table(found: DataFrame) -> np.ndarray:
    """One bit for each place that a fingerprint falls on; TABLE_BITS / 64 rows at most reach the driver."""
    place = F.pmod("fingerprint", F.lit(TABLE_BITS))
    parts = found.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, CAST(pmod(fingerprint, {TABLE_BITS}) % 64 AS INT))")))
    table = np.zeros(TABLE_BITS // 64, np.int64)
    for at, bits in parts.collect():
        table[at] = bits
    return np.unpackbits(table.astype("<i8").view(np.uint8), bitorder="little")


def marked(
    docs: DataFrame, items: DataFrame, span: int = SPAN, text: str = "text", item_key: str = "item_id", keep_text: bool = True
) -> DataFrame:
    """Adds a struct ``leak`` to every row: n_words, n_hit, n_items, items (sorted ids) and contaminated.

    A word is hit if it lies in any stretch that an item has too.  Null and
    empty texts have no words and no hits; empty items match nothing.  Items
    without an id hit words but aren't listed.  Repeated rows are each marked.
    Either table may be empty.  Other columns come back unchanged.
    """
    found = staged(item_stretches(items, span, item_key), "item-stretches")
    lengths = [int(x[0]) for x in found.select("length").distinct().collect()]  # at most ``span`` of them
    bits = np.packbits(_bit_table(found), bitorder="little")

    def work(part: pa.RecordBatch) -> dict:
        words = Words(part["text"], LETTERS)
        hits = []
        for length in lengths:
            at, fingerprint, whole = stretches(words, length)
            place = signed(fingerprint) % TABLE_BITS
            passed = (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
            hits.append((at[passed], fingerprint[passed], whole[passed], np.full(int(passed.sum()), length)))
        at, fingerprint, whole, length = (np.concatenate(x) for x in zip(*hits)) if hits else (np.zeros(0, np.int64), *[np.zeros(0, np.uint64)] * 2, np.zeros(0, np.int64))
        order = np.argsort(at, kind="stable")
        at = at[order]
        fields = [signed(fingerprint[order]), signed(whole[order]), (at - words.first[words.text_of()[at]]).astype(np.int32), length[order].astype(np.int32)]
        values = pa.StructArray.from_arrays([pa.array(x) for x in fields], ["fingerprint", "stretch", "start", "length"])
        bounds = np.searchsorted(at, words.first).astype(np.int32)
        return {"row": part["row"], "n_words": words.count, "hits": pa.ListArray.from_arrays(pa.array(bounds), values)}

    at, row, restored = packed(docs, text, keep_text)
    rows = at.select(row, F.col(f"c{docs.columns.index(text)}").alias("text"))
    read = over_texts(rows, work, f"row {rows.schema['row'].dataType.simpleString()}, n_words long, hits {_HITS}")
    read = staged(read.withColumn("at", F.monotonically_increasing_id()), "text-stretches")

    hits = read.where(F.size("hits") > 0).select("at", F.explode("hits").alias("hit")).select("at", "hit.*")
    joined = hits.join(found, ["fingerprint", "stretch", "length"]).groupBy("at").agg(
        F.array_sort(F.collect_set(F.struct("start", "length"))).alias("spans"), F.array_sort(F.collect_set("item")).alias("items")
    )
    covered = F.expr("""aggregate(spans, named_struct('n', 0L, 'upto', 0L), (a, s) -> named_struct(
        'n', a.n + greatest(0L, s.start + s.length - greatest(a.upto, CAST(s.start AS BIGINT))),
        'upto', greatest(a.upto, CAST(s.start + s.length AS BIGINT))), a -> a.n)""")
    leaks = joined.select("at", covered.alias("n_hit"), "items")
    leak = F.struct(
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"),
    )
    return read.join(leaks, "at", "left").select(*restored, leak.alias("leak"))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, how much of it occurs in the benchmark, and in which items."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return marked(docs, items, keep_text=False).select(
        "doc_id", "leak.n_words", "leak.n_hit", "leak.n_items", F.sha2(F.concat_ws(",", "leak.items"), 256).alias("items_sha256"), "leak.contaminated"
    )
