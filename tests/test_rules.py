"""Rules written in SQL: bound values, kept rows and outcomes.  All rows are made up for the tests."""

from datetime import datetime

import pytest

from gatehouse.operators.rules import Rule, bad_rows
from gatehouse.plans.rules import SQL_RULE_RUN_SQL, sql_rule_run
from gatehouse.sources.schemas import CLICKSTREAM_RAW, CUSTOMERS_RAW
from oracle import assert_same

T0 = datetime(2024, 1, 1)


@pytest.fixture()
def root(spark, tmp_path):
    names = ["ann", "o'neil", "x' OR '1'='1", None, "ann"]
    customers = [(f"c{i}", n, None if i == 1 else "e@x.test", "active", T0, "crm", T0) for i, n in enumerate(names)]
    clicks = [("e1", "u", t, "/a", T0, T0, 0, i) for i, t in enumerate(["click", "Click", None])]
    spark.createDataFrame(customers, CUSTOMERS_RAW).write.parquet(f"{tmp_path}/customers_raw.parquet")
    spark.createDataFrame(clicks, CLICKSTREAM_RAW).write.parquet(f"{tmp_path}/clickstream_raw.parquet")
    for name in ("signup_feed", "click_messages"):  # landed tables that no rule reads
        (tmp_path / f"{name}.parquet").mkdir()
    return str(tmp_path)


def outcome(run):
    return {r.rule: (r.table_name, r.row_count, r.bad_rows, r.bad_rate, r.passed) for r in run.collect()}


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_default_rules_match_sql(spark, data_dir, sample):
    root = str(data_dir / sample)
    assert_same(sql_rule_run(spark, root), SQL_RULE_RUN_SQL, root)


@pytest.mark.parametrize("value,hits", [("ann", 2), ("o'neil", 1), ("x' OR '1'='1", 1), ("' OR true -- ", 0), ("c.name", 0)])
def test_values_are_only_data(spark, root, value, hits):
    rule = Rule("named", "customers_raw", "name = :wanted -- as given", {"wanted": value})
    assert outcome(sql_rule_run(spark, root, [rule])) == {"named": ("customers_raw", 5, hits, hits / 5, False)}


def test_rules_may_query_other_tables_and_bad_rows_are_kept(spark, root):
    rules = [
        Rule("no_email", "customers_raw", "email IS NULL"),
        Rule("busy", "customers_raw", "(SELECT count(*) FROM clickstream_raw) > :most AND name = 'ann'", {"most": 2}),
        Rule("type", "clickstream_raw", "event_type <> 'click'"),
    ]
    found = outcome(sql_rule_run(spark, root, rules, namespace="kept_rules"))
    assert {k: v[2] for k, v in found.items()} == {"no_email": 1, "busy": 2, "type": 1}
    kept = spark.table("kept_rules.bad_customers_raw")
    assert sorted((r.rule, r.customer_id) for r in kept.collect()) == [("busy", "c0"), ("busy", "c4"), ("no_email", "c1")]
    # A later run takes the place of these rows, also where nothing is bad any more.
    sql_rule_run(spark, root, [Rule("none", "customers_raw", "false")], namespace="kept_rules")
    assert spark.table("kept_rules.bad_customers_raw").count() == 0


def test_a_condition_that_is_null_makes_no_row_bad(spark, root):
    sql_rule_run(spark, root)
    assert bad_rows(spark, Rule("null", "clickstream_raw", "event_type = NULL")).count() == 0


def test_rules_with_one_name_are_refused(spark, root):
    with pytest.raises(ValueError, match="names"):
        sql_rule_run(spark, root, [Rule("a", "customers_raw", "true")] * 2)
