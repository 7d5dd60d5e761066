"""Quality rules: drop repetitive texts and texts unlike their language.

A text is compared with references for its language: how often each class of
character occurs, and how often each of some very common words does.  The
measure is the Jensen-Shannon distance (0: the same, 1: nothing in common).
Short texts have unreliable histograms, so each comparison has a least length
below which it isn't made, and the limit for words is higher in short texts.

References are sums over all rows.  Languages that hold less than a
thousandth of all words share one reference made of the whole table, so there
are at most 1,001 of them whatever the table's size; that is what makes it
safe to send them to every task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roster_engine.llm.words import LINES, LOWER, Words, covered, mixed, over_texts, packed, per_text, pick, runs_hash

# Function words of widely used European languages.
COMMON_WORDS = (
    "a al and are as au auf by con da das de del den der des di die do du e ein el en es est et for from het i il in is "
    "ist it la las le les los mit na nicht of on ou par pas por pour que qui se sich sie su sur that the this to un una "
    "und une van von was which with y zu"
).split()

CLASSES = ("lower", "upper", "digit", "space", "sentence mark", "other mark", "beyond ASCII")
#: Words that a language needs in the table for its texts to be compared with it.
LANGUAGE_WORDS = 5_000
#: Common words of a clean text of n words are rarely further from its language than this over the root of n.
SHORT_DISTANCE = 2.6
STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean"


def _classes() -> np.ndarray:
    table = np.full(256, 5, np.uint8)
    table[97:123], table[65:91], table[48:58], table[128:] = 0, 1, 2, 6
    table[[9, 10, 11, 12, 13, 32]] = 3
    table[list(b".,;:!?'\"-()")] = 4
    return table


_CLASS = _classes()
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def histograms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per text, how many characters each class has, and how often each common word (then any other word) occurs."""
    words = Words(texts, LOWER)
    whole = (words.raw & 0xC0) != 0x80
    kinds = _CLASS[words.raw]
    chars = np.stack([per_text((kinds == k) & whole, words.offsets) for k in range(len(CLASSES))], 1)
    known = Words(pa.array(COMMON_WORDS), LOWER).hashes()
    order = np.argsort(known)
    h = words.hashes()
    at = np.minimum(np.searchsorted(known[order], h), len(known) - 1)
    which = np.where(known[order][at] == h, order[at], len(known))
    bins = len(known) + 1
    counts = np.bincount(words.text_of() * bins + which, minlength=bins * len(words.count))
    return chars, counts.reshape(-1, bins)


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance, to base 2, between the rows of two tables of counts."""
    with np.errstate(divide="ignore", invalid="ignore"):
        p = np.nan_to_num(p / p.sum(1, keepdims=True))
        q = np.nan_to_num(q / q.sum(1, keepdims=True))
        m = (p + q) / 2
        parts = [np.where(x > 0, x * np.log2(x / m), 0).sum(1) for x in (p, q)]
    return np.sqrt(np.maximum(0, (parts[0] + parts[1]) / 2))


def statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts that show repetition and clutter; see :func:`judged`."""
    words = Words(texts)
    n = words.count
    whole = (words.data & 0xC0) != 0x80
    lines = Words(texts, LINES)
    with_word = np.searchsorted(words.begin, lines.begin) < np.searchsorted(words.begin, lines.end)
    of_line = lines.text_of()[with_word]
    keys = mixed(lines.hashes()[with_word] + mixed(of_line.astype(np.uint64) + np.uint64(1)))
    _, firsts = np.unique(keys, return_index=True)
    dup_lines = np.bincount(of_line, minlength=len(n)) - np.bincount(of_line[firsts], minlength=len(n))

    windows = runs_hash(words.hashes(), 5)
    at = np.flatnonzero(words.left()[: len(windows)] >= 5)
    keys = mixed(windows[at] + mixed(words.text_of()[at].astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = at[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] if len(at) else at
    repeated = per_text(covered(twice, 5, len(words)), words.first)
    return {
        "n_words": n,
        "word_chars": per_text(words.inside & whole, words.offsets),
        "n_symbols": per_text(_SYMBOL[words.data], words.offsets),
        "n_dup_lines": dup_lines,
        "n_repeat_words": repeated,
        "base_failed": (n < 10) | (100 * repeated > 20 * n),
    }


def references(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """The summed histograms of each language that has LANGUAGE_WORDS words or more in the table."""
    bins = len(CLASSES) + len(COMMON_WORDS) + 1

    def summed(part: pa.RecordBatch) -> dict:
        both = np.concatenate(histograms(part["text"]), 1)
        names = part["lang"].dictionary_encode(null_encoding="encode")
        which = names.indices.to_numpy(zero_copy_only=False)
        total = np.zeros((len(names.dictionary), bins), np.int64)
        np.add.at(total, which, both)
        return {"lang": names.dictionary, "counts": total.tolist()}

    rows = pick(docs, text, lang).toDF("text", "lang").withColumn("lang", F.col("lang").cast("string"))
    parts = over_texts(rows, summed, "lang string, counts array<long>")
    by_lang = parts.where("lang IS NOT NULL").groupBy("lang").agg(*[F.sum(F.col("counts")[i]).alias(f"b{i}") for i in range(bins)])
    words = sum(F.col(f"b{i}") for i in range(len(CLASSES), bins))
    return {r[0]: np.array(r[1:], float) for r in by_lang.where(words >= LANGUAGE_WORDS).collect()}


def distances(chars: np.ndarray, words: np.ndarray, langs: list[str | None], known: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """How far each text's characters and common words are from its language.

    Without a language, a text is held against the one it is most like.  Of a
    language that ``known`` lacks nothing can be said, and both are NaN.
    """
    wanted = np.stack([known.get(x, np.zeros(len(CLASSES) + words.shape[1])) for x in langs])
    found = np.stack([distance(chars, wanted[:, : len(CLASSES)]), distance(words, wanted[:, len(CLASSES) :])])
    found[:, [x not in known for x in langs]] = np.nan
    if known and (bare := np.flatnonzero([x is None for x in langs])).size:
        each = [np.broadcast_to(x, (len(bare), len(x))) for x in known.values()]
        tried = np.stack([[distance(chars[bare], x[:, : len(CLASSES)]), distance(words[bare], x[:, len(CLASSES) :])] for x in each])
        found[:, bare] = tried[np.argmin(tried.sum(1), 0), :, np.arange(len(bare))].T
    return found[0], found[1]


def judged(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    most_char_distance: float = 0.29,
    most_word_distance: float = 0.27,
    least_chars: int = 300,
    least_words: int = 60,
    keep_text: bool = True,
) -> DataFrame:
    """Adds a struct ``quality`` to every row: the counts, both distances and ``kept``.

    ``base_failed``: under ten words, or over a fifth of all words in five-word
    windows that the text has more than once.  ``kept``: not ``base_failed``,
    and no distance that the text is long enough for is above its limit.  For
    words that is ``most_word_distance``, or more in texts so short that chance
    alone takes them further.

    A null or empty text has no words and fails.  Without a language, a text is
    compared with the one it is most like.  Languages with under LANGUAGE_WORDS
    words in the table have null distances, which fail no text.  Rows are judged one by
    one, so repeated rows get the same verdict.  An empty table gives an empty
    table.  The other columns may have any names; they come back unchanged.
    """
    known = references(docs, text, lang)

    def work(part: pa.RecordBatch) -> dict:
        texts = part["text"]
        stats = statistics(texts)
        chars, words = histograms(texts)
        by_char, by_word = distances(chars, words, part["lang"].to_pylist(), known)
        odd = (chars.sum(1) >= least_chars) & (by_char > most_char_distance)
        most = np.maximum(most_word_distance, SHORT_DISTANCE / np.sqrt(np.maximum(stats["n_words"], 1)))
        odd |= (stats["n_words"] >= least_words) & (by_word > most)
        far = {"char_distance": pa.array(by_char, from_pandas=True), "word_distance": pa.array(by_word, from_pandas=True)}
        return stats | far | {"row": part["row"], "kept": ~stats["base_failed"] & ~odd}

    at, row, restored = packed(docs, text, keep_text)
    rows = at.select(
        row,
        F.col(f"c{docs.columns.index(text)}").alias("text"),
        F.col(f"c{docs.columns.index(lang)}").cast("string").alias("lang"),
    )
    added = STATISTICS + ", char_distance double, word_distance double, kept boolean"
    out = over_texts(rows, work, f"row {rows.schema['row'].dataType.simpleString()}, {added}")
    names = [x.split()[0] for x in added.split(", ")]
    return out.select(*restored, F.struct(*names).alias("quality"))


def sampling_weight() -> Column:
    """How much a text is like its language, above 0 and up to 1, from the distances that :func:`judged` adds; 1 where there are none."""
    return F.greatest(F.coalesce((1 - F.col("quality.char_distance")) * (1 - F.col("quality.word_distance")), F.lit(1.0)), F.lit(0.001))


def document_quality(spark, sf_dir: str) -> DataFrame:
    """Every document's quality counts and whether it is kept."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    return judged(docs, keep_text=False).select("doc_id", *[f"quality.{x}" for x in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "char_distance", "word_distance"
    )])
