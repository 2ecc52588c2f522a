"""Order-export cleaning: reference SQL, sketch error bounds and text appends."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from shopkeep.operators import profile
from shopkeep.plans import orders
from tests.oracle import assert_same_rows, duck_rows

CASES = [
    (orders.drop_duplicate_rows, orders.DROP_DUPLICATE_ROWS_SQL),
    (orders.duplicate_count, orders.DUPLICATE_COUNT_SQL),
    (orders.null_profile, orders.NULL_PROFILE_SQL),
    (orders.column_medians, orders.COLUMN_MEDIANS_SQL),
    (orders.conflicting_order_versions, orders.CONFLICTING_ORDER_VERSIONS_SQL),
    (orders.clean_order_export, orders.CLEAN_ORDER_EXPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference(spark, data_root, job, sql, folder):
    d = os.path.join(data_root, folder)
    assert_same_rows(job(spark, d).collect(), duck_rows(sql, d))


def test_approx_medians_within_one_percent(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    got = {r["column"]: r for r in orders.approx_column_medians(spark, d).collect()}
    for col in ["customer_id", "unit_count", "order_total"]:
        values = sorted(v for (v,) in duck_rows(
            f"SELECT {col} FROM (SELECT DISTINCT * FROM order_exports) WHERE {col} IS NOT NULL", d))
        n = len(values)
        assert got[col]["values"] == n
        ranks = [i + 1 for i, v in enumerate(values) if v == got[col]["median"]]
        assert ranks and min(abs(r - n / 2) for r in ranks) <= 0.01 * n + 1
    assert got["legacy_ref"]["median"] is None and got["legacy_ref"]["values"] == 0


def test_small_dirty_table(spark):
    # Invented rows: a repeat, gaps and a text with a comma and quotes.
    rows = [(1, 1.0, "Leeds", None), (1, 1.0, "Leeds", None), (2, 2.0, None, None),
            (3, None, 'York, "Old"', None)]
    df = spark.createDataFrame(rows, "`Order ID` long, `Unit  Count` double, `Ship-To` string, "
                                     "Blank double")
    out = profile.clean_table(df).orderBy("order_id").collect()
    assert [tuple(r) for r in out] == [(1, 1.0, "Leeds", None), (2, 2.0, "Unknown", None),
                                       (3, 1.5, 'York, "Old"', None)]
    literal = profile.clean_table(df, string_fill=None).orderBy("order_id").collect()
    assert literal[1]["ship-to"] is None


def test_append_text_table_adds_rows_each_run(spark, data_root, tmp_dir):
    d = os.path.join(data_root, "sf0.001")
    target = f"{tmp_dir}/text_table"
    first = orders.append_text_table(spark, d, location=target, name=None)
    n = first.count()
    orders.append_text_table(spark, d, location=target, name=None)
    stored = spark.read.parquet(target)
    assert stored.count() == 2 * n
    assert all(t == "string" for _, t in stored.dtypes)
    sample = stored.where(F.col("legacy_ref") != "").count()
    assert sample == 0
    ids = [r["order_id"] for r in stored.limit(5).collect()]
    assert all("." not in i for i in ids)
    cleaned = orders.cleaned_export_frame(spark, d)
    want = cleaned.agg(F.sum("order_total")).first()[0]
    got = stored.agg(F.sum(F.col("order_total").cast("double"))).first()[0]
    assert math.isclose(got, 2 * want, rel_tol=1e-12)


def test_repeated_rows_are_compared_behind_the_only_shuffle(spark):
    df = spark.range(0, 4, 1, 2).selectExpr("id % 2 AS `a.b`", "CASE WHEN id < 2 THEN 0.0D ELSE -0.0D END AS x")
    found = profile.drop_duplicate_rows(df)
    above, *shuffled = found._jdf.queryExecution().executedPlan().toString().split("Exchange")
    assert "HashAggregate" in above and len(shuffled) == 1 and "HashAggregate" not in shuffled[0]
    assert sorted(r["a.b"] for r in found.collect()) == [0, 1]
