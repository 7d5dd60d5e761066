"""Near copies: a Jaccard join on word n-grams with PartEnum signatures.

Sets of one size band that are similar enough differ in at most k n-grams.
With the n-grams dealt to more than k parts, some part is the same in both
sets, so the two share its signature: no similar pair is missed.  Parts come
in groups, and the subsets of a group that may be left untouched are listed
(here: either one of two).

Parts that hold a common phrase alone are the same in many unrelated sets.  But
similar sets share more signatures than one, so each set leaves out as many of
its most common ones as it can spare: some shared signature remains.

What shares a signature is gathered into clusters, and only inside a cluster
are sets compared.  Neither step lists all pairs: a signature links its sets
to one of them, and a comparison is left out when it can't change which sets
hang together.  Equal sets count as one from the start.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_engine.llm.staging import staged
from roster_engine.llm.words import LOWER, Words, mixed, over_texts, pick, runs_hash, signed, slices

#: N-grams that one task compares at most, or twice as many where a cluster is split.
TASK_NGRAMS = 4_000_000
#: Signatures that one task counts, about.
TASK_SIGNATURES = 1_000_000
BANDS = ("own", "above")  # a set's own size band, and the next one where similar sets may be


def ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Every text's distinct n-gram hashes in ascending order, and where each text's begin.

    A text of fewer than ``n`` words has all its words as its one n-gram.
    """
    words = Words(texts, LOWER)
    grams = runs_hash(words.hashes(), n)
    at = np.flatnonzero(words.left()[: len(grams)] >= n)
    of, grams = words.text_of()[at], grams[at]
    for length in range(1, n):
        short = np.flatnonzero(words.count == length)
        if len(short):
            of = np.concatenate([of, short])
            grams = np.concatenate([grams, runs_hash(words.hashes(), length)[words.first[short]]])
    order = np.lexsort((grams, of))
    of, grams = of[order], grams[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (of[1:] != of[:-1])
    return grams[new], np.searchsorted(of[new], np.arange(len(texts) + 1))


class Signatures:
    """PartEnum signatures for pairs of sets with a Jaccard similarity of ``percent`` / 100 or more."""

    def __init__(self, percent: int):
        self.similarity = percent / 100
        ratio = self.similarity**-3
        bounds = [1]
        while bounds[-1] < 1 << 40:
            bounds.append(max(bounds[-1] + 1, int(np.ceil(bounds[-1] * ratio))))
        self.bounds = np.array(bounds)
        largest = self.bounds[1:] - 1
        self.differ = np.floor(2 * largest * (1 - self.similarity) / (1 + self.similarity) + 1e-9).astype(np.int64)
        # A few more parts than needed, since two parts may be the same only for being empty.
        parts = self.differ + 1 + np.where(self.differ > 0, 2 + self.differ // 8, 0)
        self.parts = parts + parts % 2

    def of(self, grams: np.ndarray, first: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For a set's own size band and the one above: signatures, the place of the set of each, and how many each set can spare."""
        size = np.diff(first)
        own = np.searchsorted(self.bounds, size, "right") - 1
        reach = np.floor(size / self.similarity + 1e-9).astype(np.int64)
        above = np.flatnonzero((size > 0) & (reach >= self.bounds[own + 1]))
        return [self._of_band(grams, first, np.flatnonzero(size > 0), own), self._of_band(grams, first, above, own + 1)]

    def _of_band(self, grams: np.ndarray, first: np.ndarray, sets: np.ndarray, band: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        spare = np.zeros(len(first) - 1, np.int64)
        sets = sets[self.differ[band[sets]] > 0]  # else only equal sets are similar
        size = np.diff(first)[sets]
        parts = self.parts[band[sets]]
        if not len(sets):
            return np.zeros(0, np.uint64), np.zeros(0, np.int64), spare
        at = np.repeat(first[sets] - (np.cumsum(size) - size), size) + np.arange(int(size.sum()))
        values = grams[at]
        # Parts are ranges of the hash, so each is one stretch of a sorted set.
        start = np.cumsum(parts) - parts
        place = np.repeat(start, size) + ((values >> np.uint64(32)).astype(np.int64) * np.repeat(parts, size) >> 32)
        new = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        full = place[new]
        of = np.searchsorted(start, full, "right") - 1
        sums = np.add.reduceat(mixed(values), new)
        seed = mixed((band[sets][of] << 32).astype(np.uint64) + (full - start[of]).astype(np.uint64) + np.uint64(1))
        empty = parts - np.bincount(of, minlength=len(sets))
        # Seen from one set, whatever is similar to it differs in no more than this.
        reach = np.floor(size / self.similarity + 1e-9)
        differ = np.minimum(np.floor((size + reach) * (1 - self.similarity) / (1 + self.similarity) + 1e-9), self.differ[band[sets]])
        shared = (parts - differ - empty).astype(np.int64)  # signatures in common with any similar set, at least
        spare[sets] = np.maximum(shared - 1, 0)
        bare = np.flatnonzero(shared <= 0)
        blank = mixed(mixed(band[sets][bare].astype(np.uint64)) + np.uint64(7))
        return np.concatenate([mixed(sums ^ seed), blank]), np.concatenate([sets[of], sets[bare]]), spare


def hopeful_groups(which: np.ndarray, first: np.ndarray, percent: int) -> list[np.ndarray]:
    """Groups of sets that may hold similar pairs; ``which`` numbers the n-grams of all sets.

    With every set's n-grams in one order, the rarest first, similar sets share
    one among the first few.  What many sets have in common comes last there,
    so a passage that occurs everywhere makes no group.
    """
    size = np.diff(first)
    of = np.repeat(np.arange(len(size)), size)
    order = np.lexsort((which, np.bincount(which)[which], of))
    use = np.arange(len(of)) - first[of] <= size[of] - -(-size[of] * percent // 100)
    of, grams = of[use], which[order][use]
    shared = np.bincount(grams, minlength=int(which.max()) + 1) > 1
    of, grams = of[shared[grams]], grams[shared[grams]]
    label = np.arange(len(size))
    while len(of):
        least = np.full(len(shared), len(size))
        np.minimum.at(least, grams, label[of])
        new = label.copy()
        np.minimum.at(new, of, least[grams])
        new = new[new]
        if (new == label).all():
            break
        label = new
    order = np.argsort(label, kind="stable")
    parts = np.split(order, np.flatnonzero(np.diff(label[order])) + 1)
    return [x for x in parts if len(x) > 1]


def linked(nodes: np.ndarray, grams: np.ndarray, first: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Similar pairs of the given sets, enough to join all sets that similar pairs connect."""
    if len(nodes) < 2:
        return []
    _, which = np.unique(grams, return_inverse=True)
    found = []
    for group in hopeful_groups(which, first, percent):
        size = np.diff(first)[group]
        start = np.concatenate([[0], np.cumsum(size)])
        at = np.repeat(first[group] - start[:-1], size) + np.arange(start[-1])
        _, own = np.unique(which[at], return_inverse=True)
        found += [(int(nodes[group[i]]), int(nodes[group[j]])) for i, j in _linked(own, start, percent)]
    return found


def _linked(which: np.ndarray, first: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Compares one set at a time with all others.

    That may stop when all sets not yet compared hang together, since every
    other pair has been looked at.
    """
    size = np.diff(first)
    common = np.bincount(which)
    central = np.argsort(-np.add.reduceat(common[which], first[:-1]) / size, kind="stable")
    group = np.arange(len(size))
    waiting = np.ones(len(size), bool)
    found = []
    mark = np.zeros(len(common), np.int64)
    while True:
        members = np.bincount(group[waiting], minlength=len(size))
        if np.count_nonzero(members) < 2:
            return found
        open_sets = waiting[central]
        if members.max() > 1:  # the largest group may be left for last, and then needs no comparison
            open_sets &= group[central] != np.argmax(members)
        i = central[np.argmax(open_sets)]
        waiting[i] = False
        own = which[first[i] : first[i + 1]]
        mark[own] = 1
        shared = np.add.reduceat(mark[which], first[:-1])
        mark[own] = 0
        for j in np.flatnonzero(100 * shared >= percent * (size + size[i] - shared)):
            if group[j] != group[i]:
                found.append((i, j))
                group[group == group[j]] = group[i]


def components(edges: DataFrame) -> DataFrame:
    """For every node of the edges (``a``, ``b``), the least node that it is connected to, as ``least``."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = staged(both, "edges")
    found = staged(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least")), "labels")
    while True:
        near = both.join(found.select(F.col("a").alias("b"), "least"), "b").groupBy("a").agg(F.min("least").alias("near"))
        jump = found.select(F.col("a").alias("least"), F.col("least").alias("far"))
        new = found.join(near, "a").join(jump, "least", "left")
        new = new.select("a", F.least("least", "near", "far").alias("least"), (F.least("near", "far") < F.col("least")).alias("moved"))
        new = staged(new, "labels")
        found = new.select("a", "least")
        if new.where("moved").isEmpty():
            return found


def _signatures(part: pa.Table | pa.RecordBatch, band: str) -> tuple[np.ndarray, np.ndarray]:
    """The signatures of all sets in one band, and where each set's begin."""
    lists = part[band].combine_chunks() if isinstance(part, pa.Table) else part[band]
    return lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(), dtype=np.int64)])


def _counted(sets: DataFrame) -> DataFrame:
    """``pack, signatures, n``: of the signatures of a pack of sets, those that recur anywhere, and how often."""
    total = sets.agg(F.coalesce(F.sum(F.size("own") + F.size("above")), F.lit(0))).first()[0]
    buckets = total // TASK_SIGNATURES + 1

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pack = batch["pack"].to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], pack[1:] != pack[:-1]]))
            for start, end in zip(starts, [*starts[1:], len(pack)]):
                part = batch.slice(start, end - start)
                found, n = np.unique(np.concatenate([_signatures(part, band)[0] for band in BANDS]), return_counts=True)
                bucket = ((found.view(np.uint64) >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                to, first = np.unique(bucket[order], return_index=True)
                bounds = pa.array([*first, len(found)], pa.int32())
                lists = [pa.ListArray.from_arrays(bounds, pa.array(x[order])) for x in (found, n)]
                yield pa.RecordBatch.from_arrays([pa.array(to), pa.array(np.full(len(to), pack[start])), *lists], ["bucket", "pack", "signatures", "n"])

    def count(dealt: pa.Table) -> pa.Table:
        lists = dealt["signatures"].combine_chunks()
        _, which = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        n = np.bincount(which, dealt["n"].combine_chunks().flatten().to_numpy()).astype(np.int64)[which]
        recurs = n > 1
        ends = np.concatenate([[0], np.cumsum(recurs)])[np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])]
        found = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x[recurs])) for x in (lists.flatten().to_numpy(), n)]
        return pa.table({"pack": dealt["pack"], "signatures": found[0], "n": found[1]})

    dealt = sets.select("pack", *BANDS).mapInArrow(deal, "bucket long, pack long, signatures array<long>, n array<long>")
    return dealt.groupBy("bucket").applyInArrow(count, "pack long, signatures array<long>, n array<long>")


def candidates(sets: DataFrame) -> DataFrame:
    """Edges (``a``, ``b``) that connect all sets with a shared signature, without the most common ones that sets can spare.

    Signatures are counted by ranges of their hash.  Each pack of sets sends
    every signature once, and gets back those that recur.
    """

    def chosen(_, own: pa.Table, counted: pa.Table) -> pa.Table:
        known, total = (counted[c].combine_chunks().flatten().to_numpy() for c in ("signatures", "n"))
        order = np.argsort(known)
        known, total = known[order], total[order]
        nodes, kept = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for band in BANDS if len(known) else ():
            found, first = _signatures(own, band)
            of = np.repeat(np.arange(len(own)), np.diff(first))
            at = np.minimum(np.searchsorted(known, found), len(known) - 1)
            recurs = known[at] == found
            found, of, n = found[recurs], of[recurs], total[at[recurs]]
            order = np.lexsort((found, -n, of))
            found, of = found[order], of[order]
            place = np.arange(len(of)) - np.searchsorted(of, of)
            stays = place >= own[f"spare_{band}"].to_numpy()[of]
            nodes.append(own["node"].to_numpy()[of[stays]])
            kept.append(found[stays])
        return pa.table({"node": np.concatenate(nodes), "signature": np.concatenate(kept)})

    packs = sets.select("pack", "node", *BANDS, *[f"spare_{b}" for b in BANDS]).where("size(own) + size(above) > 0")
    kept = packs.groupBy("pack").cogroup(_counted(packs).groupBy("pack")).applyInArrow(chosen, "node long, signature long")
    kept = staged(kept, "signatures")
    shared = kept.groupBy("signature").agg(F.min("node").alias("b"), F.max("node").alias("most")).where("b < most")
    return kept.join(shared, "signature").where("node <> b").select(F.col("node").alias("a"), "b").distinct()


def near_copies(docs: DataFrame, n: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_shingles`` and ``component``, the least key that links lead to.

    Two texts link if their sets of ``n``-word shingles have a Jaccard
    similarity of ``percent`` / 100 or more.  Null and empty texts have no
    shingles and link with nothing.  Rows without a key have no component and
    link nothing.  Repeated rows are copies of each other.  An empty table
    gives an empty table.
    """
    signatures = Signatures(percent)

    def sets(part: pa.RecordBatch) -> dict:
        grams, first = ngram_sets(part["text"], n)
        size = np.diff(first)
        nodes = _digests(grams, first)
        # Of equal sets in a pack, one has the signatures.  Rows without a key have none.
        keyed = np.flatnonzero(part["key"].is_valid().to_numpy(zero_copy_only=False))
        speaks = np.zeros(len(size), bool)
        speaks[keyed[np.unique(nodes[keyed], return_index=True)[1]]] = True
        pack = uuid.uuid4().int >> 65
        out = {"key": part["key"], "n_shingles": size, "node": nodes, "pack": np.full(len(size), pack)}
        for band, (found, of, spare) in zip(BANDS, signatures.of(grams, first), strict=True):
            found, of = found[speaks[of]], of[speaks[of]]
            order = np.argsort(of, kind="stable")
            bounds = np.searchsorted(of[order], np.arange(len(size) + 1)).astype(np.int32)
            out[band] = pa.ListArray.from_arrays(pa.array(bounds), pa.array(signed(found[order])))
            out[f"spare_{band}"] = spare
        return out

    rows = pick(docs, key, text).toDF("key", "text")
    key_type = rows.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, n_shingles long, node long, pack long, own array<long>, spare_own long, above array<long>, spare_above long"
    read = staged(over_texts(rows, sets, schema), "sets")

    known = read.where("key IS NOT NULL AND n_shingles > 0")
    nodes = staged(known.groupBy("node").agg(F.min("key").alias("key"), F.min("n_shingles").alias("size")), "nodes")
    clusters = components(candidates(read)).withColumnRenamed("a", "node").join(nodes, "node")

    tasks = clusters.groupBy("least").agg(F.ceil(F.sum("size") / TASK_NGRAMS).cast("int").alias("chunks"))
    members = clusters.join(tasks, "least").withColumn("chunk", F.pmod(F.xxhash64("node"), "chunks").cast("int"))
    wanted = rows.join(members.select("key", "node", "least", "chunks", "chunk"), "key")

    # Texts take far less room in a shuffle than their n-grams do.
    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    dealt = wanted.withColumn("other", other).select("node", "text", "least", F.least("chunk", "other").alias("x"), F.greatest("chunk", "other").alias("y"))

    def links(group: pa.Table) -> pa.Table:
        nodes, sets_of = [], []
        for part in (x for batch in group.to_batches() for x in slices(batch)):
            grams, first = ngram_sets(part["text"], n)
            own = part["node"].to_numpy()
            same = _digests(grams, first) == own  # a repeated key may have other texts
            nodes.append(own[same])
            sets_of.append(pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(signed(grams))).filter(pa.array(same)))
        own, at = np.unique(np.concatenate(nodes), return_index=True)
        lists = pa.concat_arrays(sets_of).take(pa.array(at))
        first = lists.offsets.to_numpy().astype(np.int64)
        found = linked(own, lists.values.to_numpy(), first, percent)
        return pa.table({"a": pa.array([x[0] for x in found], pa.int64()), "b": pa.array([x[1] for x in found], pa.int64())})

    similar = components(dealt.groupBy("least", "x", "y").applyInArrow(links, "a long, b long"))
    grouped = similar.withColumnRenamed("a", "node").join(nodes, "node")
    heads = grouped.groupBy("least").agg(F.min("key").alias("component"))
    heads = grouped.join(heads, "least").select("node", "component")
    heads = nodes.join(heads, "node", "left").select("node", F.coalesce("component", "key").alias("component"))
    component = F.when(F.col("key").isNotNull() & (F.col("n_shingles") > 0), F.col("component")).otherwise(F.col("key"))
    out = read.select("key", "n_shingles", "node").join(heads, "node", "left")
    return out.select(F.col("key").alias(key), "n_shingles", component.alias("component"))


def _digests(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash for each set."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(grams + np.uint64(99)))])
    return signed(mixed(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64)))


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to: 90 % of all three-word shingles in common."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return near_copies(docs, n=3, percent=90).withColumnRenamed("component", "component_id")
