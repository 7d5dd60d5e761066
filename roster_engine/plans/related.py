"""Loading any set of tables that refer to each other, from a description of their rules.

Parents load before the tables that refer to them, whatever order they are
described in.  A row is rejected by the first rule it breaks: ``required`` (a
null), ``length`` (too many characters, not counting trailing spaces), then
``foreign_key`` (the row it refers to is not stored).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from graphlib import CycleError, TopologicalSorter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roster_engine.plans.store import path_exists
from roster_engine.session import written


@dataclass(frozen=True)
class TableRules:
    """``required``: columns that may not be null, all if not given; ``references``: the table that a column's values are keys of."""

    name: str
    key: str
    required: tuple[str, ...] | None = None
    max_length: Mapping[str, int] = field(default_factory=dict)
    references: Mapping[str, str] = field(default_factory=dict)


#: A sales schema: regions have nations, nations have customers, and customers have orders.
SALES = (
    TableRules("region", "r_regionkey"),
    TableRules("nation", "n_nationkey", references={"n_regionkey": "region"}),
    TableRules("customer", "c_custkey", max_length={"c_mktsegment": 9}, references={"c_nationkey": "nation"}),
    TableRules("orders", "o_orderkey", references={"o_custkey": "customer"}),
)


def load_order(tables: tuple[TableRules, ...]) -> list[TableRules]:
    """The tables with parents first; raises if one is missing or references form a circle."""
    by_name = {t.name: t for t in tables}
    for t in tables:
        if missing := set(t.references.values()) - set(by_name):
            raise ValueError(f"{t.name} refers to {', '.join(sorted(missing))}, which is not described")
    try:
        return [by_name[n] for n in TopologicalSorter({t.name: sorted(set(t.references.values())) for t in tables}).static_order()]
    except CycleError as error:
        raise ValueError(f"references form a circle: {' -> '.join(error.args[1])}") from error


def _first(checks: list[tuple[str, Column]]) -> Column:
    """The first column whose check finds a fault, or null."""
    return F.coalesce(*[F.when(fault, name) for name, fault in checks], F.lit(None).cast("string"))


@dataclass
class RelatedStore:
    """Stored tables under one folder: ``tables/<name>``, and ``quarantine/<name>`` for rejected rows with their rule."""

    spark: SparkSession
    root: str

    def path(self, part: str, name: str) -> str:
        return f"{self.root}/{part}/{name}"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path("tables", name))

    def quarantine(self, name: str) -> DataFrame:
        """Rejected rows, with ``_rule`` and ``_column``; one that was rejected in several runs appears once."""
        return self.spark.read.parquet(self.path("quarantine", name)).distinct()

    def load(self, incoming: Mapping[str, DataFrame], tables: tuple[TableRules, ...] = SALES) -> DataFrame:
        """Load the incoming rows of every table; returns ``table_name, id, outcome, column`` for each row.

        ``outcome`` is ``loaded``, ``skipped`` (its key is stored, or another
        row of this run has it) or the rule that ``column`` breaks.  Of rows
        with one key, the least by its values is taken.  Repeating a run, also
        one that stopped half-way, adds nothing twice.
        """
        order = load_order(tables)
        keys = {t.name: t.key for t in order}
        return reduce(DataFrame.unionByName, [self._load_table(t, incoming[t.name], keys) for t in order])

    def _load_table(self, rules: TableRules, rows: DataFrame, keys: Mapping[str, str]) -> DataFrame:
        columns, target = rows.columns, self.path("tables", rules.name)
        if not path_exists(self.spark, target):
            rows.limit(0).write.mode("append").parquet(target)
        required = [c for c in columns if rules.required is None or c in {rules.key, *rules.required}]
        faults = {
            "required": _first([(c, F.col(c).isNull()) for c in required]),
            "length": _first([(c, F.char_length(F.rtrim(c)) > rules.max_length[c]) for c in columns if c in rules.max_length]),
            "foreign_key": _first([(c, F.col(c).isNotNull() & F.col(f"_known_{c}").isNull()) for c in columns if c in rules.references]),
        }
        checked = rows
        for column, parent in rules.references.items():
            known = self.table(parent).select(F.col(keys[parent]).alias(f"_known_{column}"))
            checked = checked.join(known, F.col(column) == F.col(f"_known_{column}"), "left")
        rule = F.coalesce(*[F.when(fault.isNotNull(), F.struct(F.lit(name).alias("rule"), fault.alias("column"))) for name, fault in faults.items()])
        checked = checked.select(*columns, rule.alias("_broken"))

        stored = self.table(rules.name).select(F.col(rules.key).alias("_stored"))
        same_key = Window.partitionBy(rules.key, F.col("_broken").isNull()).orderBy(*columns)
        checked = checked.join(stored, F.col(rules.key) == F.col("_stored"), "left").withColumn("_place", F.row_number().over(same_key))
        new = F.when(F.col("_stored").isNull() & (F.col("_place") == 1), "loaded").otherwise("skipped")
        result = written(checked.select(*columns, F.coalesce("_broken.rule", new).alias("_outcome"), F.col("_broken.column").alias("_column")), "related")

        rejected = result.filter("_column IS NOT NULL").select(*columns, F.col("_outcome").alias("_rule"), "_column")
        rejected.write.mode("append").parquet(self.path("quarantine", rules.name))
        result.filter("_outcome = 'loaded'").select(*columns).write.mode("append").parquet(target)
        return result.select(F.lit(rules.name).alias("table_name"), F.col(rules.key).cast("long").alias("id"), F.col("_outcome").alias("outcome"), F.col("_column").alias("column"))
