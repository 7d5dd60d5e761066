"""From raw documents to token ids: five stages, each a table that the next one reads.

    quality rules -> near copies -> benchmark passages -> source mix -> token ids

Every stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame.  All but
the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_engine.llm import contamination, mixture, quality, similarity, tokens
from roster_engine.llm.staging import removed_afterwards, staged_alone
from roster_engine.session import written


def _apart(docs: DataFrame) -> DataFrame:
    """The table with other names for columns that are called like what the operators add."""
    taken = ("quality", "leak", "mix")
    return docs.toDF(*[f"column_{i}" if n.lower() in taken else n for i, n in enumerate(docs.columns)])


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject, null and empty texts among them.  Repeated rows share a verdict."""
    return quality.judged(_apart(docs)).where("quality.kept").drop("quality").toDF(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of every group of near copies: the one with the least id, or any if none has an id.

    Repeated rows are a group.  Rows without a text are like nothing else, so all stay.
    """
    # Ids may be missing or repeated, so rows are told apart by a hash of id and text.  Writing numbered rows would take another copy of all texts.
    at = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    key, text = (f"c{docs.columns.index(n)}" for n in ("doc_id", "text"))
    mark = F.xxhash64(key, text)

    def kept() -> DataFrame:
        rows = at.select(F.struct(F.col(key).isNull().alias("missing"), F.col(key).alias("id"), mark.alias("mark")).alias("key"), text)
        groups = similarity.near_copies(rows, key="key", text=text).where("key = component")
        repeated = (F.count("*") > 1) & (F.max("n_shingles") > 0)
        return groups.groupBy("key.mark").agg(repeated.alias("repeated"))

    first = staged_alone(spark, kept, "kept")
    rows = at.withColumn("mark", mark)
    out = rows.join(first.where("NOT repeated"), "mark", "left_semi")
    if not (repeated := first.where("repeated")).isEmpty():
        out = out.union(rows.join(repeated, "mark", "left_semi").dropDuplicates(["mark"]))
    return out.select(at.columns).toDF(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that share ten words in a row, or a whole shorter item, with the benchmark.  Rows without a text stay."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return contamination.marked(_apart(docs), items).where(~F.col("leak.contaminated")).drop("leak").toDF(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents until every source has its share; texts like their language come first more often.

    Rows without a source are one source.  Repeated rows are counted one by one.
    """
    judged = quality.judged(_apart(docs))
    mixed = mixture.mixed_sources(judged, quality=quality.sampling_weight(), size="quality.n_words").drop("quality").where("mix.copies > 0")
    copies = F.explode(F.array_repeat(F.lit(1), F.col("mix.copies").cast("int")))
    return mixed.withColumn("mix", copies).drop("mix").toDF(*docs.columns)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the ids of all texts and returns where each document lies."""
    return tokens.token_index(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("near copies", keep_one_of_each_group),
    ("benchmark", drop_benchmark_passages),
    ("mix", mix_sources),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written before the next begins; their intermediate tables go then."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        with removed_afterwards(spark):
            docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
