"""Running user-written SQL rules over the landed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gatehouse.operators.rules import Rule, judge_rules, marked_bad_rows
from gatehouse.sources.catalog import ensure_database, register_raw_tables, replace_table
from gatehouse.sources.tables import new_workspace

DEFAULT_RULES = (
    Rule("missing_email", "customers_raw", "email IS NULL"),
    Rule("created_after_landing", "customers_raw", "created_at > landed_at"),
    Rule(
        "unknown_event_type",
        "clickstream_raw",
        "NOT array_contains(:known_types, event_type)",
        {"known_types": ["page_view", "click", "signup", "purchase"]},
    ),
    Rule(
        "repeated_event",
        "clickstream_raw",
        "event_id IN (SELECT event_id FROM clickstream_raw GROUP BY event_id HAVING count(*) > 1)",
    ),
)


def sql_rule_run(
    spark: SparkSession, root: str, rules: Sequence[Rule] = DEFAULT_RULES, namespace: str = "gatehouse_rules"
) -> DataFrame:
    """Check the landed tables against SQL rules and report each rule's outcome.

    The landed tables are readable by name in the rules.  Bad rows are saved for
    inspection as the table ``bad_<table>`` of ``namespace``, in place of those of an
    earlier run, with the name of the rule in ``rule``.  They are counted there, so each
    rule is evaluated once.  A broken rule raises nothing.
    """
    names = [r.name for r in rules]
    if not rules or len(set(names)) < len(names):
        raise ValueError("rules need names of their own")
    register_raw_tables(spark, root)
    ensure_database(spark, namespace, location=new_workspace(spark, "rules"))
    kept = {}
    for table in dict.fromkeys(r.table for r in rules):
        found = marked_bad_rows(spark, [r for r in rules if r.table == table])
        kept[table] = replace_table(found, f"bad_{table}", namespace)
    return judge_rules(spark, rules, kept)


# DuckDB SQL stating what the run returns with its default rules.
SQL_RULE_RUN_SQL = """
WITH bad AS (
  SELECT 'missing_email' AS rule, 'customers_raw' AS table_name, count(*) AS row_count,
         count(*) FILTER (WHERE email IS NULL) AS bad_rows FROM customers_raw
  UNION ALL
  SELECT 'created_after_landing', 'customers_raw', count(*), count(*) FILTER (WHERE created_at > landed_at)
  FROM customers_raw
  UNION ALL
  SELECT 'unknown_event_type', 'clickstream_raw', count(*),
         count(*) FILTER (WHERE event_type NOT IN ('page_view', 'click', 'signup', 'purchase')) FROM clickstream_raw
  UNION ALL
  SELECT 'repeated_event', 'clickstream_raw', count(*), count(*) FILTER (WHERE event_id IS NOT NULL AND times > 1)
  FROM (SELECT event_id, count(*) OVER (PARTITION BY event_id) AS times FROM clickstream_raw))
SELECT rule, table_name, row_count, bad_rows,
       CASE WHEN row_count = 0 THEN 0.0 ELSE bad_rows / row_count END AS bad_rate,
       row_count >= 1000 AND CASE WHEN row_count = 0 THEN 0.0 ELSE bad_rows / row_count END <= 0.05 AS passed
FROM bad
"""
