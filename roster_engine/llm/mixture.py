"""Mixing sources to target weights with weighted sampling without replacement.

Each source gets a target in words.  Whole epochs come first: a source whose
target is 1.4 times its size gives every document once.  The rest is sampled:
each document draws an exponential key scaled by its weight, and documents are
taken in the order of their keys until their words reach the rest.

The order within a source is never built in one task.  Keys fall into bins,
bins are summed, and only the bin in which the target is reached is sorted.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roster_engine.llm.quality import judged, sampling_weight
from roster_engine.llm.staging import staged
from roster_engine.llm.words import Words, over_texts, packed

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_EPOCHS = 2
BINS = 1 << 14


def targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_EPOCHS) -> DataFrame:
    """Adds ``target`` to one row per source (``source``, ``source_size``).

    Sources in code point order, null last, take the weights in turn and share
    ``share`` times all words.  None gets over ``most`` times its size; what is
    left over goes to the others by weight.  That ends at one level: a source
    gets its limit or level times weight, whichever is less.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("limit", most * F.col("source_size").cast("double"))
    fullest = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    upto, onward = fullest.rowsBetween(Window.unboundedPreceding, -1), fullest.rowsBetween(0, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("limit").over(upto), F.lit(0.0))
    rows = rows.withColumn("level", left / F.sum("weight").over(onward))
    fits = F.when(F.col("level") <= F.col("limit") / F.col("weight"), F.col("level"))
    level = F.coalesce(F.max(fits).over(Window.partitionBy()), F.lit(float("inf")))
    return rows.select("source", "source_size", F.least("limit", level * F.col("weight")).alias("target"))


def mixed_sources(
    docs: DataFrame,
    text: str = "text",
    source: str = "source",
    key: str = "doc_id",
    quality: Column | str | None = None,
    size: Column | str | None = None,
    seed: int = 17,
    keep_text: bool = True,
    **mix,
) -> DataFrame:
    """Adds a struct ``mix`` to every row: size, source_size, target and copies (how often the mix has the row).

    ``quality`` is a positive weight for sampling, a column of ``docs`` or made of
    them; a null or other value counts as 1.  ``size`` has the number of words,
    where they are already counted; else they are counted here.  Draws depend on the key, the
    text's length, the weight and the seed alone, so reruns agree, and repeated rows share a draw but are counted one by one.
    Null and empty texts have no words and cost nothing.  Null sources are one
    source.  An empty table gives an empty table.
    """

    def work(part: pa.RecordBatch) -> dict:
        return {"row": part["row"], "source": part["source"], "draw": part["draw"], "size": Words(part["text"]).count}

    given = F.lit(1.0) if quality is None else F.col(quality) if isinstance(quality, str) else quality
    counted = F.lit(None) if size is None else F.col(size) if isinstance(size, str) else size
    added = given.cast("double").alias("sampling weight"), counted.cast("long").alias("words")
    at, row, restored = packed(docs.select("*", *added), text, keep_text)
    restored, given, counted = restored[:-2], F.col(at.columns[-2]), F.col(at.columns[-1])
    column = {n: F.col(f"c{docs.columns.index(n)}") for n in (text, source, key)}
    uniform = (F.pmod(F.xxhash64(column[key], F.length(column[text]), F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weight = F.coalesce(F.when((given > 0) & ~F.isnan(given), given), F.lit(1.0))
    # exp(-key) of the exponential key -ln(u) / weight lies between 0 and 1; the largest come first
    columns = row, column[source].alias("source"), (1 - F.pow(uniform, 1 / weight)).alias("draw")
    if size is None:
        rows = at.select(*columns, column[text].alias("text"))
        kind = rows.schema["row"].dataType.simpleString()
        read = over_texts(rows, work, f"row {kind}, source {rows.schema['source'].dataType.simpleString()}, draw double, size long")
    else:
        read = at.select(*columns, F.coalesce(counted, F.lit(0)).alias("size"))
    read = staged(read.withColumn("at", F.monotonically_increasing_id()).withColumn("bin", F.least(F.floor(F.col("draw") * BINS), F.lit(BINS - 1)).cast("int")), "mix")

    bins = read.groupBy("source", "bin").agg(F.sum("size").alias("words"))
    plan = targets(bins.groupBy("source").agg(F.sum("words").alias("source_size")), **mix)
    plan = plan.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1))
    plan = plan.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("bin")) - F.col("words")
    starts = bins.withColumn("before", before).join(plan.select(F.col("source").alias("s"), "rest"), F.col("source").eqNullSafe(F.col("s")))
    cut = starts.where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("words") > F.col("rest"))).select(F.col("source").alias("s"), F.col("bin").alias("cut"), "before")
    plan = plan.join(cut, F.col("source").eqNullSafe(F.col("s")), "left").drop("s").withColumnRenamed("source", "s").withColumn("cut", F.coalesce("cut", F.lit(BINS)))

    rows = read.join(plan, F.col("source").eqNullSafe(F.col("s")))
    edge = rows.where(F.col("bin") == F.col("cut"))
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("draw", "at")) - F.col("size") / 2 + F.col("before")
    edge = edge.withColumn("more", (upto <= F.col("rest")).cast("long"))
    others = rows.where(F.col("bin") != F.col("cut")).withColumn("more", (F.col("bin") < F.col("cut")).cast("long") * (F.col("rest") > 0).cast("long"))
    mix_of = F.struct("size", "source_size", "target", (F.col("epochs") + F.col("more")).cast("long").alias("copies"))
    return edge.unionByName(others).select(*restored, mix_of.alias("mix"))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document the mix takes, and its source's target."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "source", "lang")
    taken = (F.col("mix.size") * F.col("mix.copies")).alias("taken")
    return mixed_sources(judged(docs), quality=sampling_weight(), size="quality.n_words", keep_text=False).select("doc_id", "mix.size", "mix.source_size", "mix.target", taken)
