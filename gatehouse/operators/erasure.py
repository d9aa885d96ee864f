"""Finding and erasing everything that is held about a person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.operators.components import connected_components
from gatehouse.operators.records import trimmed

ID, EMAIL = "id:", "email:"


def _id_key() -> Column:
    return F.concat(F.lit(ID), trimmed("customer_id"))


def _email_key() -> Column:
    return F.concat(F.lit(EMAIL), F.lower(trimmed("email")))


def keys_of_persons(customers: DataFrame, ids: DataFrame) -> DataFrame:
    """All ids and emails (``key``) of the persons who hold one of the ``customer_id`` in ``ids``.

    Records belong to one person when they share an id or an email, ignoring white space
    around both and the case of emails, directly or through other records.
    """
    known = ids.select(_id_key().alias("key")).filter(F.col("key").isNotNull()).distinct()
    links = customers.select(_id_key().alias("a"), _email_key().alias("b")).dropna().distinct()
    persons = connected_components(links)
    found = persons.join(known, F.col("node") == F.col("key"), "left_semi").select("component").distinct()
    others = persons.join(found, "component", "left_semi").select(F.col("node").alias("key"))
    return known.union(others).distinct()


def erase(customers: DataFrame, keys: DataFrame) -> DataFrame:
    """The records that hold none of ``keys``, unchanged; those without an id go by their email."""
    rows = customers.withColumns({"_id": _id_key(), "_email": _email_key()})
    for column in ("_id", "_email"):
        rows = rows.join(keys, F.col(column) == F.col("key"), "left_anti")
    return rows.drop("_id", "_email")
