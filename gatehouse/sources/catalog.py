"""Exposing raw and stored tables to SQL through the session catalog.

Jobs address tables by path, but analysts query them by name with
``spark.sql``.  Raw tables are registered as views over their Parquet files;
a versioned table is exposed as a view over its current version, and
re-pointing that view is a single catalog statement, so readers switch from
one complete version to the next.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from gatehouse.sources.schemas import RAW_TABLES
from gatehouse.sources.tables import VersionedTable, read_raw

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _checked(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain SQL identifier: {name!r}")
    return name


def register_raw_tables(spark: SparkSession, root: str, names=tuple(RAW_TABLES)) -> list[str]:
    """Register each raw table under ``root`` as a temporary view of its name."""
    for name in names:
        read_raw(spark, root, name).createOrReplaceTempView(_checked(name))
    return list(names)


def run_sql(spark: SparkSession, root: str, statement: str) -> DataFrame:
    """Run ``statement`` with the raw tables of ``root`` registered as views."""
    register_raw_tables(spark, root)
    return spark.sql(statement)


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` unless it exists; a new one keeps its tables below ``location``."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_checked(database)}{where}")


def replace_table(df: DataFrame, name: str, database: str) -> DataFrame:
    """Save ``df`` as the table ``database.name``, in place of an earlier one, and read it by name."""
    qualified = f"{_checked(database)}.{_checked(name)}"
    df.write.mode("overwrite").saveAsTable(qualified)
    return df.sparkSession.table(qualified)


def switch_view(spark: SparkSession, name: str, table: str, database: str) -> DataFrame:
    """Point the view ``database.name`` at ``database.table`` in one statement and read it."""
    view, source = (f"{_checked(database)}.{_checked(n)}" for n in (name, table))
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {source}")
    return spark.table(view)


def publish_view(spark: SparkSession, table: VersionedTable, name: str, database: str = "default") -> str:
    """Point the catalog view ``database.name`` at the table's current version."""
    head = table.head()
    if head is None:
        raise ValueError(f"{table.path} has no committed version")
    ensure_database(spark, database)
    location = table.location_path(head.location) + "/data"
    qualified = f"{_checked(database)}.{_checked(name)}"
    spark.sql(f"CREATE OR REPLACE VIEW {qualified} AS SELECT * FROM parquet.`{location}`")
    return qualified
