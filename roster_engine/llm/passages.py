"""Removing passages that repeat across documents, with Aho-Corasick automata.

A passage of ``span`` words that two documents share has the same least-hashed
phrase of half that length in both.  So the work goes in three steps:

1. Phrases are counted by document; those of two or more documents recur.
2. Around each recurring phrase, a document's words are cut out as a passage.
   Equal passages become one.  The windows of what is left are counted in the
   same way, which confirms what recurs and names its smallest document.
3. Documents are dealt to blocks.  A block gets the phrases that its documents
   have, compiles their openings into one automaton, and streams its documents
   through it.  Where a phrase stands, the windows around it are looked up.

An automaton serves one block, so its size depends on the block and not on the
corpus.  Windows that only one document has go nowhere, so a passage that
stands in many different surroundings costs no more than in one.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_engine.llm.staging import staged
from roster_engine.llm.words import Words, covered, over_texts, pick, runs_hash, signed, slices

SPAN = 50
#: Words of a phrase that an automaton looks for.  The window lookup settles the rest, and longer patterns only take memory.
OPENING = 8
#: Characters of text in a block.
BLOCK_CHARS = 8_000_000


def least_phrases(words: Words, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each window of ``span`` words starts, where its least-hashed phrase starts, and that phrase's hash."""
    size = span // 2
    runs = runs_hash(words.hashes(), size)
    n = len(words) - span + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least, at = runs[:n].copy(), np.arange(n)
    for shift in range(1, span - size + 1):
        lower = runs[shift : shift + n] < least
        least[lower] = runs[shift : shift + n][lower]
        at[lower] = np.flatnonzero(lower) + shift
    windows = np.flatnonzero(words.left()[:n] >= span)
    return windows, at[windows], least[windows]


def phrases(words: Words, span: int) -> tuple[np.ndarray, np.ndarray]:
    """The least-hashed phrases of all windows, without repeats: where they start, and their hashes."""
    _, at, found = least_phrases(words, span)
    at, which = np.unique(at, return_index=True)
    return at, found[which]


class Block:
    """What recurs in a block of documents: an automaton of phrase openings, and the windows around them with their smallest document."""

    def __init__(self, openings: list[str], windows: np.ndarray, owners: np.ndarray, span: int):
        self.span = span
        self.automaton = ahocorasick.Automaton()
        for opening in openings:
            self.automaton.add_word(f" {opening} ", True)
        self.automaton.make_automaton()
        order = np.argsort(windows)
        self.windows, self.owners = windows[order], owners[order]

    def repeated(self, line: str, windows: np.ndarray, key) -> np.ndarray | None:
        """Which words of the text lie in a window that a smaller document has too; None if none do.

        ``line`` is the text with one space before and after every word, and
        ``windows`` the hashes of its windows.
        """
        if not len(self.windows) or not len(windows):
            return None
        ends = np.fromiter((end for end, _ in self.automaton.iter(line)), np.int64)
        if not len(ends):
            return None
        spaces = np.flatnonzero(np.frombuffer(line.encode("utf-32-le"), np.uint32) == 32)
        size = self.span // 2
        first = np.searchsorted(spaces, ends) - min(OPENING, size)
        near = np.unique(first[:, None] - np.arange(self.span - size + 1))
        near = near[(near >= 0) & (near < len(windows))]
        at = np.minimum(np.searchsorted(self.windows, windows[near]), len(self.windows) - 1)
        near, at = near[self.windows[at] == windows[near]], at[self.windows[at] == windows[near]]
        near = near[(self.owners[at] < key).astype(bool)]
        return covered(near, self.span, len(spaces) - 1) if len(near) else None


def without_repeats(docs: DataFrame, span: int = SPAN, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_words``, ``n_removed`` and ``kept``, the words that stay, joined by one space.

    A word goes if it lies in a window of ``span`` words that also starts in a
    document with a smaller key.  Windows are judged on the input.  Null and
    empty texts have no words.  Rows without a key keep all words and take
    none from others; rows with the same key are one document to others and
    leave each other alone.  An empty table gives an empty table.
    """
    rows = pick(docs, key, text).toDF("key", "text")
    kind = rows.schema["key"].dataType.simpleString()

    def listed(part: pa.RecordBatch) -> dict:
        words = Words(part["text"])
        at, found = phrases(words, span)
        pair = np.unique(np.stack([words.text_of()[at], signed(found)], 1), axis=0) if len(at) else np.zeros((0, 2), np.int64)
        return {"key": part["key"].take(pa.array(pair[:, 0])), "phrase": pair[:, 1]}

    keyed = rows.where("key IS NOT NULL")
    seen = staged(over_texts(keyed, listed, f"key {kind}, phrase long"), "phrases")
    recurring = seen.groupBy("phrase").agg(F.min("key").alias("least"), F.max("key").alias("most")).where("least < most").select("phrase")
    needed = staged(seen.join(recurring, "phrase").distinct(), "recurring")
    by_document = needed.groupBy("key").agg(F.collect_list("phrase").alias("phrases"))

    def cut(part: pa.RecordBatch) -> dict:
        words = Words(part["text"])
        at, found = phrases(words, span)
        lists = part["phrases"]
        offsets = lists.offsets.to_numpy()
        wanted = np.stack([np.repeat(np.arange(len(part)), np.diff(offsets)), lists.flatten().to_numpy()], 1)
        pairs = {tuple(x) for x in wanted.tolist()}
        of = words.text_of()[at]
        use = np.array([p in pairs for p in zip(of.tolist(), signed(found).tolist())], bool)
        at, found, of = at[use], found[use], of[use]
        first = np.maximum(at - (span - span // 2), words.first[of])
        last = np.minimum(at + span, words.first[of + 1])
        data = words.data.tobytes()
        pieces = [b" ".join(data[words.begin[a] : words.end[b - 1]].split()).decode() for a, b in zip(first, last)]
        return {"key": part["key"].take(pa.array(of)), "phrase": signed(found), "passage": pieces, "before": at - first}

    with_phrases = keyed.join(by_document, "key")
    pieces = over_texts(with_phrases, cut, f"key {kind}, phrase long, passage string, before int")
    passages = pieces.groupBy("phrase", "passage", "before").agg(F.min("key").alias("least"), F.max("key").alias("most"))
    passages = staged(passages.withColumnRenamed("passage", "text"), "passages")

    def opened(part: pa.RecordBatch) -> dict:
        words = Words(part["text"])
        windows, at, _ = least_phrases(words, span)
        of = words.text_of()[windows]
        own = at == words.first[of] + part["before"].to_numpy()[of]
        of = pa.array(of[own])
        return {c: part[c].take(of) for c in ("phrase", "least", "most")} | {"window": signed(runs_hash(words.hashes(), span)[windows[own]])}

    windows = over_texts(passages, opened, f"phrase long, least {kind}, most {kind}, window long")
    shared = windows.groupBy("phrase", "window").agg(F.min("least").alias("owner"), F.max("most").alias("most"))
    shared = staged(shared.where("owner < most").drop("most"), "windows")
    wording = F.array_join(F.slice(F.split("text", " "), F.col("before") + 1, min(OPENING, span // 2)), " ")
    wordings = passages.groupBy("phrase").agg(F.min(wording).alias("wording")).join(shared.select("phrase").distinct(), "phrase")

    blocks = max(1, -(-int(rows.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]) // BLOCK_CHARS))
    block = F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int")
    wanted = needed.select(block.alias("block"), "phrase").distinct()
    sent = wanted.join(shared, "phrase").select("block", "window", "owner", F.lit(None).cast("string").alias("wording"))
    sent = sent.unionByName(wanted.join(wordings, "phrase").select("block", "wording").distinct(), allowMissingColumns=True)

    def cleaned(texts: pa.Table, known: pa.Table) -> pa.Table:
        found = known.filter(known["window"].is_valid())
        recurring = Block(known["wording"].drop_null().to_pylist(), found["window"].to_numpy(), found["owner"].to_numpy(), span)
        out = {"key": texts["key"], "n_words": [], "n_removed": [], "kept": []}
        for part in (x for batch in texts.to_batches() for x in slices(batch)):
            words = Words(part["text"])
            hashes = signed(runs_hash(words.hashes(), span))
            for i, (name, value) in enumerate(zip(part["key"].to_pylist(), part["text"].to_pylist())):
                kept = b" ".join((value or "").encode().split()).decode()
                n = int(words.count[i])
                own = hashes[words.first[i] : max(words.first[i], words.first[i + 1] - span + 1)]
                gone = recurring.repeated(f" {kept} ", own, name) if name is not None else None
                if gone is not None:
                    kept = " ".join([w for w, g in zip(kept.split(" "), gone.tolist()) if not g])
                out["n_words"].append(n)
                out["n_removed"].append(0 if gone is None else int(gone.sum()))
                out["kept"].append(kept)
        return pa.table({"key": out["key"], "n_words": pa.array(out["n_words"], pa.int64()), "n_removed": pa.array(out["n_removed"], pa.int64()), "kept": pa.array(out["kept"], pa.string())})

    texts = rows.withColumn("block", F.coalesce(block, F.lit(0)))
    cleaned_rows = texts.groupBy("block").cogroup(sent.groupBy("block")).applyInArrow(cleaned, f"key {kind}, n_words long, n_removed long, kept string")
    return cleaned_rows.withColumnRenamed("key", key)


def document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document repeat an earlier one, and a digest of the rest."""
    cleaned = without_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
