"""Erasing persons, compared with a search through all records."""

from datetime import datetime

import pytest

from gatehouse.plans import customers
from gatehouse.sources.schemas import CUSTOMERS_RAW, RAW_TABLES
from gatehouse.sources.tables import Warehouse

T0 = datetime(2024, 1, 1)


def clean(row):
    """Id and email of a record as they are compared."""
    texts = [(x or "").strip(" \t\r\n") or None for x in (row[0], row[2])]
    return texts[0], texts[1] and texts[1].lower()


def left_after(rows, ids):
    """Spread from the ids over shared ids and emails until nothing more is found."""
    gone_ids, gone_emails, size = set(ids), set(), -1
    while size != len(gone_ids) + len(gone_emails):
        size = len(gone_ids) + len(gone_emails)
        for i, e in map(clean, rows):
            if (i and i in gone_ids) or (e and e in gone_emails):
                gone_ids |= {i} - {None}
                gone_emails |= {e} - {None}
    return [r for r in rows if clean(r)[0] not in gone_ids and clean(r)[1] not in gone_emails]


def plain(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_closed_customers_are_erased(spark, data_dir, sample):
    root = str(data_dir / sample)
    rows = [tuple(r) for r in customers.ingest_customer_sources(spark, root).collect()]
    current = customers.customer_current_state(spark, root).collect()
    closed = {r.customer_id.strip() for r in current if (r.status or "").strip(" \t\r\n").lower() == "closed"}
    assert closed
    kept = customers.customer_erasure_run(spark, root)
    assert plain(kept) == sorted(left_after(rows, closed), key=repr)


def test_erased_persons_stay_away(spark, tmp_path):
    # Made-up records: c1 and c3 share a person through c2 and two emails.
    people = [("c1", "A@x.test"), (" c2 ", "a@x.test "), ("c2", "b@x.test"), ("c3", "B@X.test"), (None, "b@x.test"), ("c4", None), (None, None), ("c5", "")]
    rows = [(i, None, e, "active", T0, "crm", T0) for i, e in people]
    spark.createDataFrame(rows, CUSTOMERS_RAW).write.parquet(f"{tmp_path}/customers_raw.parquet")
    spark.createDataFrame([], RAW_TABLES["signup_feed"]).write.parquet(f"{tmp_path}/signup_feed.parquet")
    warehouse = f"{tmp_path}/wh"

    def run(ids):
        return {(r.customer_id, r.email) for r in customers.customer_erasure_run(spark, str(tmp_path), ids, warehouse).collect()}

    left = {("c4", None), (None, None), ("c5", "")}
    assert run(["c1"]) == left
    wh = Warehouse(spark, warehouse)
    for table in ("customers_current", "customers_history"):
        assert {r.customer_id for r in wh.read(table).collect()} == {"c4", "c5"}
    # The records are still in the sources, but nobody asks for their erasure again.
    assert run([]) == left
    assert run(["c4"]) == left - {("c4", None)}
