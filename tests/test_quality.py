"""Quality gates: thresholds, the order checks are judged in, and one-pass plans."""

from datetime import datetime

import pytest

from gatehouse.operators import quality
from gatehouse.operators.quality import DataQualityError
from gatehouse.sources.schemas import CUSTOMERS_RAW


def customers(spark, n, null_emails=0, empty_emails=0):
    """Made-up customer records for the test: ids, placeholder emails, one source."""
    rows = []
    for i in range(n):
        if i < null_emails:
            email = None
        elif i < null_emails + empty_emails:
            email = ""
        else:
            email = f"user{i}@example.com"
        rows.append((f"cust_{i:04d}", "Name", email, "active", datetime(2024, 1, 1), "crm", datetime(2024, 1, 1)))
    return spark.createDataFrame(rows, CUSTOMERS_RAW)


def test_empty_table_has_zero_rate_and_fails_on_rows(spark):
    row = quality.gate_report(customers(spark, 0)).first()
    assert (row.row_count, row.null_count, row.null_rate) == (0, 0, 0.0)
    assert not row.passed and row.failed_check == "min_rows"


@pytest.mark.parametrize(
    "n,nulls,passed,failed",
    [
        (999, 0, False, "min_rows"),
        (1000, 50, True, None),
        (1000, 51, False, "max_null_rate"),
        (10, 10, False, "min_rows"),
    ],
)
def test_threshold_edges(spark, n, nulls, passed, failed):
    row = quality.gate_report(customers(spark, n, nulls)).first()
    assert row.passed is passed
    assert row.failed_check == failed


def test_empty_strings_are_not_null(spark):
    row = quality.gate_report(customers(spark, 1000, null_emails=10, empty_emails=200)).first()
    assert row.null_count == 10 and row.passed


def test_enforce_raises_naming_the_check(spark):
    with pytest.raises(DataQualityError) as failure:
        quality.enforce_gate(quality.gate_report(customers(spark, 10, 10)))
    assert failure.value.check == "min_rows"


def test_check_results_report_without_raising(spark):
    rows = quality.check_results(
        customers(spark, 20, 5), [quality.min_rows(1000), quality.max_null_rate("email", 0.05)]
    ).collect()
    assert [(r.check_name, r.passed) for r in rows] == [("min_rows", False), ("max_null_rate", False)]
    assert rows[1].observed == pytest.approx(0.25)


def test_validate_raises_at_first_failed_check(spark):
    with pytest.raises(DataQualityError) as failure:
        quality.validate(customers(spark, 20, 5), quality.default_checks())
    assert failure.value.check == "min_rows"


def test_gate_is_one_scan_without_python(spark, data_dir):
    from gatehouse.sources.tables import read_raw

    df = quality.gate_report(read_raw(spark, str(data_dir / "sf0.01"), "customers_raw"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    assert "ReadSchema: struct<email:string>" in plan
    assert "Python" not in plan


def test_hourly_windows_sum_to_table(spark, data_dir):
    from gatehouse.sources.tables import read_raw

    df = read_raw(spark, str(data_dir / "sf0.01"), "customers_raw")
    hourly = quality.validate_by_window(df)
    assert hourly.agg({"row_count": "sum"}).first()[0] == df.count()


def test_summary_report_is_empty_when_the_gate_fails(spark, data_dir):
    from gatehouse.plans import customers as jobs

    small = str(data_dir / "sf0.001")  # too few rows for the default gate
    report = jobs.customer_summary_report(spark, small)
    assert report.count() == 0
    assert report.columns == ["status", "customers", "with_email", "null_rate", "first_created", "last_created"]
    with pytest.raises(DataQualityError):
        jobs.customer_quality_run(spark, small)


def test_email_shapes_per_source(spark):
    from gatehouse.operators.profile import email_quality_by_source

    # made-up email values covering each shape the report counts
    emails = [None, "", "   ", "Ann@x.test", " ann@x.test", "nobody", "a@b@c.test", "ok@x.test"]
    rows = [
        ("c%d" % i, "N", e, "active", datetime(2024, 1, 1), "crm", datetime(2024, 1, 1))
        for i, e in enumerate(emails)
    ]
    r = email_quality_by_source(spark.createDataFrame(rows, CUSTOMERS_RAW)).first()
    assert (r.rows, r.null_email, r.empty_email, r.no_at, r.not_normalized) == (8, 1, 2, 2, 2)
    assert r.null_rate == pytest.approx(1 / 8)
