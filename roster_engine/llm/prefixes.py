"""The prefix trie of a table of conversations, and what each of its nodes leads to.

A node is a distinct opening: the first ``d`` turns of one or more
conversations, which are its members.  Models that read conversations need to
read the turns of a shared opening only once, so the trie tells how much that
saves below each node.

Totals of subtrees come up the trie by bands of ``BAND`` depths.  A node adds
to its ancestors in its own band only, so it becomes at most ``BAND`` rows.
The sums of band roots, which are far fewer, then form a trie of their own and
come up in the same way.  Once they are complete, each adds to the nodes of the
band above it.  Both the rows per node and the number of rounds thus stay small
for conversations of any length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roster_engine.llm.staging import staged
from roster_engine.llm.words import pick

BAND = 32
#: Bytes of a node's key, a hash of its turns.
KEY = 16
ROOT = bytes(KEY)
#: Ids within such a range are joined before they are hashed in order.
ID_RANGE = 8192

_CHAIN = "node binary, depth int, above array<binary>, words long, ends boolean"


class _Path:
    """Where a conversation stands in the trie: the keys since the last band root, by level.

    A node of level ``k`` lies at a depth that ``band ** k`` divides.
    """

    def __init__(self, band: int):
        self.band, self.depth, self.node, self.levels = band, 0, ROOT, [[ROOT]]

    def turn(self, content: bytes) -> list[bytes]:
        """Goes on by one turn; returns, for each level of the new node, the keys above it in its band, or in the last band if it begins one."""
        self.node = hashlib.blake2b(self.node + content, digest_size=KEY).digest()
        self.depth += 1
        above, level, size = [], 0, 1
        while self.depth % size == 0:
            if level == len(self.levels):
                self.levels.append([ROOT])
            above.append(b"".join(self.levels[level]))
            if self.depth % (size * self.band) == 0:
                self.levels[level] = [self.node]
            else:
                self.levels[level].append(self.node)
            level, size = level + 1, size * self.band
        return above


def _chained(band: int, schema: pa.Schema):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, last = [], None, None
        for batch in batches:
            for conv, content, words in zip(*(batch[i].to_pylist() for i in range(3))):
                if path is None or conv != last:
                    if out:
                        out[-1][-1] = True
                    path, last = _Path(band), conv
                    out.append([conv, ROOT, 0, [], 0, False])
                if content is not None:
                    above = path.turn(content)
                    out[-1][-1] = False
                    out.append([conv, path.node, path.depth, above, words, False])
            # The last row waits, since only the next one tells whether its conversation ends there.
            if len(out) > 1:
                yield _batch(out[:-1], schema)
                out = out[-1:]
        if out:
            out[-1][-1] = True
            yield _batch(out, schema)

    return run


def _batch(rows: list[list], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def openings(turns: DataFrame, conversations: DataFrame, band: int = BAND) -> DataFrame:
    """One row per conversation and opening: ``conv_id``, the opening's ``node``, and whether the conversation ``ends`` there."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    rows = pick(turns, "conv_id", "turn", "role", "text").select("conv_id", content.alias("content"), words.alias("words"), "turn")
    rows = rows.unionByName(pick(conversations, "conv_id").distinct(), allowMissingColumns=True)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "content")
    schema = f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, {_CHAIN}"
    return ordered.select("conv_id", "content", "words").mapInArrow(_chained(band, to_arrow_schema(_parse_datatype_string(schema))), schema)


def _keys(joined: Column) -> Column:
    places = F.sequence(F.lit(1), F.length(joined), F.lit(KEY))
    return F.when(F.length(joined) > 0, F.transform(places, lambda i: F.substring(joined, i, F.lit(KEY))))


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("node").agg(*[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])


def _added(rows: DataFrame, to: Column) -> DataFrame:
    """The totals of ``rows`` once for each node of the array ``to``; they count no children there."""
    return rows.select(F.explode(to).alias("node"), F.lit(0).cast("long").alias("n_children"), "n_leaves", "saved_tokens")


def subtree_totals(nodes: DataFrame, band: int = BAND) -> DataFrame:
    """``node, n_children, n_leaves, saved_tokens``: each node's children, and the sums over its subtree, itself included."""
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    level_of = nodes.select("node", "depth", "above")
    own = nodes.select(
        "node", "depth", "above", F.lit(0).cast("long").alias("n_children"),
        (F.col("n_ends") == F.col("n_convs")).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
    )
    children = nodes.where("depth > 0").select(
        F.col("parent").alias("node"), F.lit(1).cast("long").alias("n_children"), F.lit(0).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens")
    )
    sums, size = [], 1
    while True:
        inside = F.when(F.col("depth") % (size * band) != 0, _keys(F.get("above", F.lit(len(sums)))))
        rows = own.drop("depth", "above").unionByName(_added(own, inside))
        sums.append(staged(_summed(rows if sums else rows.unionByName(children)), "subtrees"))
        size *= band
        if size > deepest:
            break
        own = sums[-1].join(level_of.where(F.col("depth") % size == 0), "node")
    total = sums.pop()
    while sums:
        roots = total.join(level_of.where("depth > 0"), "node")
        total = staged(_summed(sums[-1].unionByName(_added(roots, _keys(F.get("above", F.lit(len(sums) - 1)))))), "subtrees")
        sums.pop()
    return total


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, band: int = BAND) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and for each conversation the node it ends at.

    ``turns`` has ``conv_id, turn, role, text``.  Turns go in order of
    ``turn``, null first, and those of equal ``turn`` in an order that depends on
    what they say.  A null role or text counts as empty.  Repeated rows are
    turns of their own, and turns without a conv_id make up one conversation.
    ``conversations`` has a ``conv_id`` for those that may lack turns; they end
    at the root.  Other columns don't matter.  An empty table has no nodes.

    Nodes have ``node`` (a 128-bit hash of the turns); ``conv_id``, the
    smallest member; ``depth``; ``parent_conv_id``, the parent's smallest
    member; ``n_convs``, the members; ``n_children``; ``n_leaves``, the
    childless nodes in the subtree; and ``saved_tokens``, the words that
    members of the subtree's nodes share with an earlier one.  Ends have
    ``node`` and ``conv_id``.
    """
    if band < 2:
        raise ValueError("a band must hold at least two depths")
    found = staged(openings(turns, turns if conversations is None else conversations, band), "openings")
    members = found.groupBy("node", "depth", "above", "words").agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"), F.sum(F.col("ends").cast("long")).alias("n_ends")
    )
    nearest = F.get("above", F.lit(0))
    nodes = staged(members.withColumn("parent", F.substring(nearest, -KEY, KEY)), "nodes")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    rows = nodes.select("node", "conv_id", "depth", "n_convs", "parent").join(subtree_totals(nodes, band), "node")
    # Last, since many nodes may share a parent: a skewed join can be split if nothing is grouped after it.
    trie = rows.join(parents, "parent", "left")
    columns = ("node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    return trie.select(*columns), found.where("ends").select("node", "conv_id")


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None
    for batch in batches:
        done = []
        for key, ids in zip(batch[0].to_pylist(), batch[1].to_pylist()):
            if key != node:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield _pairs(done)
    if node is not None:
        yield _pairs([(node, digest.hexdigest())])


def _pairs(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], ["node", "ends_sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: a digest of the ids, ascending and comma-joined, of the conversations that end at each node.

    Ids of a range are joined first; a node's ranges are then hashed one after
    the other, so no task holds all ids of a node that many conversations end at.
    """
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    ranges = ends.where("conv_id IS NOT NULL").groupBy("node", F.floor(F.col("conv_id") / ID_RANGE).alias("part")).agg(ids.alias("ids"))
    ordered = ranges.repartition("node").sortWithinPartitions("node", "part")
    return ordered.select("node", "ids").mapInArrow(_digests, "node binary, ends_sha256 string")


def trie_digests(turns: DataFrame, conversations: DataFrame | None = None, band: int = BAND) -> DataFrame:
    """The trie's nodes without their keys, each with a digest of the conversations that end at it."""
    nodes, ends = prefix_trie(turns, conversations, band)
    digests = staged(end_digests(ends), "ends")
    return nodes.join(digests, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))).drop("node")
