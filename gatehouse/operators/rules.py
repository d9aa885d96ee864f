"""Quality rules that users write in SQL.

A rule is a condition that is true for bad rows of one table.  It may query any
table that has a name in the session, and takes its values as named parameters
(``:name``).  Spark binds them after parsing, so a value is only ever data, whatever
quotes or SQL it contains.  The condition itself is code and runs with the rights of
the session.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.functions import rate
from gatehouse.operators.quality import DEFAULT_MAX_NULL_RATE, DEFAULT_MIN_ROWS


@dataclass(frozen=True)
class Rule:
    """``condition`` is true for the bad rows of ``table``; NULL makes no row bad."""

    name: str
    table: str
    condition: str
    values: Mapping[str, Any] = field(default_factory=dict)


def bad_rows(spark: SparkSession, rule: Rule) -> DataFrame:
    """The rows of the rule's table that break it, unchanged and repeats kept."""
    # Without TRUE, ``WHERE (name)`` could be read as an alias with a column list.  The
    # line break ends a comment that the condition may close with.
    statement = f"SELECT * FROM IDENTIFIER(:rule_table) WHERE TRUE AND ({rule.condition}\n)"
    return spark.sql(statement, args={"rule_table": rule.table, **rule.values})


def marked_bad_rows(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    """Bad rows of several rules on one table, each with the name of its rule in ``rule``.

    A row that breaks two rules is there twice.
    """
    found = [bad_rows(spark, r).select(F.lit(r.name).alias("rule"), "*") for r in rules]
    return reduce(DataFrame.unionByName, found)


def judge_rules(
    spark: SparkSession,
    rules: Sequence[Rule],
    kept: Mapping[str, DataFrame],
    min_rows: int = DEFAULT_MIN_ROWS,
    max_bad_rate: float = DEFAULT_MAX_NULL_RATE,
) -> DataFrame:
    """One row per rule: size of its table, bad rows, their share and whether it passed.

    ``kept`` has the result of :func:`marked_bad_rows` by table.  A rule passes if its
    table has ``min_rows`` and no larger share than ``max_bad_rate`` is bad.
    """
    names = spark.createDataFrame([(r.name, r.table) for r in rules], "rule string, table_name string")
    sizes = [spark.table(t).agg(F.lit(t).alias("of_table"), F.count(F.lit(1)).alias("row_count")) for t in kept]
    bad = [rows.groupBy(F.col("rule").alias("of_rule")).agg(F.count(F.lit(1)).alias("bad")) for rows in kept.values()]
    return (
        names.join(reduce(DataFrame.union, sizes), F.col("table_name") == F.col("of_table"))
        .join(reduce(DataFrame.union, bad), F.col("rule") == F.col("of_rule"), "left")
        .withColumn("bad_rows", F.coalesce("bad", F.lit(0)).cast("bigint"))
        .withColumn("bad_rate", rate("bad_rows", "row_count"))
        .select(
            "rule",
            "table_name",
            "row_count",
            "bad_rows",
            "bad_rate",
            ((F.col("row_count") >= min_rows) & (F.col("bad_rate") <= float(max_bad_rate))).alias("passed"),
        )
    )
