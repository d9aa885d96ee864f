"""Customer records: latest-record state, upserts, change history and publishing."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from gatehouse.operators import records
from gatehouse.operators.quality import DataQualityError
from gatehouse.plans import customers as jobs
from gatehouse.sources.schemas import CUSTOMERS_RAW
from gatehouse.sources.tables import VersionedTable, Warehouse, read_raw

H1, H2, H3 = datetime(2024, 1, 1, 1, 5), datetime(2024, 1, 1, 2, 5), datetime(2024, 1, 1, 3, 5)
C0 = datetime(2023, 5, 1)


def frame(spark, rows):
    """Customer records made up for the test."""
    return spark.createDataFrame(rows, CUSTOMERS_RAW)


def test_latest_record_wins_and_nulls_replace_values(spark):
    rows = [
        ("c1", "Ann", "ann@x.test", "active", C0, "crm", H1),
        ("c1", "Ann", None, "inactive", C0, "crm", H2),
        ("c1", "Ann", "zed@x.test", "active", C0, "crm", H2),  # later by email at equal time and source
        ("c1", "Ann", "b@x.test", "active", C0, "billing", H1),
        ("c2", "Bo", "bo@x.test", "active", C0, "partner_api", H1),
        ("c2", "Bo", "bo2@x.test", "active", C0, "crm", H1),
        (None, "Nobody", None, None, None, "crm", H1),
    ]
    state = {r.customer_id: r for r in records.current_state(frame(spark, rows)).collect()}
    assert set(state) == {"c1", "c2"}
    assert state["c1"].email == "zed@x.test" and state["c1"].records == 4
    assert state["c2"].source == "partner_api" and state["c2"].records == 2


def test_upsert_one_batch_at_a_time_equals_all_at_once(spark, data_dir, workdir):
    raw = read_raw(spark, str(data_dir / "odd"), "customers_raw")
    first = VersionedTable(spark, f"{workdir}/a")
    second = VersionedTable(spark, f"{workdir}/b")
    some = raw.filter(F.col("landed_at") < F.lit(datetime(2024, 1, 4)))
    assert jobs.upsert_batches(first, some, one_at_a_time=True) > 1
    jobs.upsert_batches(first, raw)
    jobs.upsert_batches(second, raw)
    assert jobs.upsert_batches(second, raw) == 0  # a rerun merges nothing
    a = sorted(map(tuple, first.read().select(*records.CURRENT_COLUMNS).collect()), key=repr)
    b = sorted(map(tuple, second.read().select(*records.CURRENT_COLUMNS).collect()), key=repr)
    expected = sorted(map(tuple, records.current_state(raw).collect()), key=repr)
    assert a == b == expected


def test_change_history_versions(spark):
    rows = [
        ("c1", "Ann", "a@x.test", "active", C0, "crm", H1),
        ("c1", "Ann", "a@x.test", "active", C0, "crm", H1),  # exact copy counts once
        ("c1", "Ann", "a@x.test", "active", C0, "billing", H2),  # no change
        ("c1", "Ann", None, "active", C0, "crm", H3),  # email to NULL
    ]
    got = [
        (r.version, r.email, r.valid_from, r.valid_to)
        for r in records.change_history(frame(spark, rows)).orderBy("version").collect()
    ]
    assert got == [(1, "a@x.test", H1, H3), (2, None, H3, None)]


def test_failed_publish_keeps_previous_version(spark, data_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS gated")
    good = read_raw(spark, str(data_dir / "sf0.01"), "customers_raw")
    jobs.publish_if_valid(good, "customers", "gated", min_rows=100)
    bad = good.withColumn("email", F.lit(None).cast("string"))
    with pytest.raises(DataQualityError):
        jobs.publish_if_valid(bad, "customers", "gated", min_rows=100)
    published = spark.table("gated.customers")
    assert published.count() == good.count()
    assert published.filter(F.col("email").isNull()).count() == good.filter(F.col("email").isNull()).count()
    jobs.publish_if_valid(good.limit(200), "customers", "gated", min_rows=100, max_null_rate=1.0)
    assert spark.table("gated.customers").count() == 200


def test_landing_rerun_adds_nothing(spark, data_dir, workdir):
    root = str(data_dir / "sf0.01")
    first = jobs.customer_landing_run(spark, root, warehouse=workdir).count()
    landed = Warehouse(spark, workdir).read_appended("customer_landing").count()
    again = jobs.customer_landing_run(spark, root, warehouse=workdir).count()
    assert first == again
    assert Warehouse(spark, workdir).read_appended("customer_landing").count() == landed


def test_create_resets_a_table_to_its_declared_schema(spark, data_dir, workdir):
    wh = Warehouse(spark, workdir)
    wh.overwrite("customers", read_raw(spark, str(data_dir / "sf0.001"), "customers_raw"))
    empty = wh.create("customers", CUSTOMERS_RAW)
    assert empty.count() == 0
    assert [f.name for f in empty.schema.fields] == CUSTOMERS_RAW.fieldNames()
    assert wh.table("customers").history().count() == 2


def test_a_staged_but_unpublished_version_stays_invisible(spark, data_dir, workdir):
    table = Warehouse(spark, workdir).table("customers")
    raw = read_raw(spark, str(data_dir / "sf0.001"), "customers_raw")
    table.commit(raw)
    # a run that stops after staging, before its log append, as a crash would
    table.stage({"data": raw.limit(3)})
    assert table.read().count() == raw.count()
    assert table.history().count() == 1


def test_change_history_has_no_frame_that_looks_ahead(spark):
    rows = [("c1", "Ann", "a@x.test", "active", C0, "crm", H1)]
    plan = records.change_history(frame(spark, rows))._jdf.queryExecution().toString().lower()
    assert "unboundedfollowing" not in plan
