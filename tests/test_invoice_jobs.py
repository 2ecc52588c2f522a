"""Invoice, customer and product jobs against DuckDB reference queries."""

from __future__ import annotations

import os
import shutil

import pytest

from shopkeep.plans import customers, invoices, products
from tests.oracle import assert_same_rows, duck_rows

CASES = [
    (invoices.invoice_date_failures, invoices.INVOICE_DATE_FAILURES_SQL),
    (invoices.invoice_lines_quality, invoices.INVOICE_LINES_QUALITY_SQL),
    (invoices.invoice_total_quantiles, invoices.INVOICE_TOTAL_QUANTILES_SQL),
    (invoices.hourly_weekday_sales, invoices.HOURLY_WEEKDAY_SALES_SQL),
    (invoices.monthly_sales_by_country, invoices.MONTHLY_SALES_BY_COUNTRY_SQL),
    (invoices.priced_invoice_lines, invoices.PRICED_INVOICE_LINES_SQL),
    (invoices.dedupe_invoice_lines, invoices.DEDUPE_INVOICE_LINES_SQL),
    (customers.customer_rfm, customers.CUSTOMER_RFM_SQL),
    (customers.cohort_retention, customers.COHORT_RETENTION_SQL),
    (customers.new_vs_returning_customers, customers.NEW_VS_RETURNING_CUSTOMERS_SQL),
    (customers.customer_country_history, customers.CUSTOMER_COUNTRY_HISTORY_SQL),
    (customers.customer_latest_country, customers.CUSTOMER_LATEST_COUNTRY_SQL),
    (customers.purchase_intervals, customers.PURCHASE_INTERVALS_SQL),
    (products.product_returns, products.PRODUCT_RETURNS_SQL),
    (products.top_products_by_country, products.TOP_PRODUCTS_BY_COUNTRY_SQL),
    (products.product_price_profile, products.PRODUCT_PRICE_PROFILE_SQL),
    (products.approx_top_products, products.APPROX_TOP_PRODUCTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference(spark, data_root, job, sql, folder):
    d = os.path.join(data_root, folder)
    assert_same_rows(job(spark, d).collect(), duck_rows(sql, d))


def test_product_pairs_matches_self_join(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    sql = products.PRODUCT_PAIRS_SQL.replace(">= 20", ">= 3")
    got = products.product_pairs(spark, d, min_invoices=3).collect()
    assert_same_rows(got, duck_rows(sql, d))


def test_components_match_union_find(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    rows = duck_rows("""SELECT DISTINCT InvoiceNo, StockCode FROM invoice_lines
                        WHERE NOT starts_with(InvoiceNo, 'C') AND Quantity > 0""", d)
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for inv, code in rows:
        a, b = find(("c", code)), find(("i", inv))
        if a != b:
            parent[a] = b
    groups: dict = {}
    for _, code in rows:
        groups.setdefault(find(("c", code)), set()).add(code)
    want = []
    for members in groups.values():
        for code in members:
            want.append((code, min(members, key=lambda s: s.encode()), len(members)))
    got = products.product_co_purchase_components(spark, d).collect()
    assert_same_rows(got, want)


def test_approx_quantiles_within_rank_error(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    totals = sorted(r[1] for r in duck_rows(
        "SELECT InvoiceNo, coalesce(sum(CAST(Quantity AS DOUBLE) * UnitPrice), 0.0) "
        "FROM invoice_lines GROUP BY InvoiceNo", d))
    n = len(totals)
    import math
    for row in invoices.approx_invoice_total_quantiles(spark, d).collect():
        target = max(1, math.ceil(row["p"] * n))
        ranks = [i + 1 for i, t in enumerate(totals) if abs(t - row["value"]) < 1e-6]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.005 * n + 1


def test_approx_distinct_customers_close(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    want = dict(duck_rows("SELECT Country, count(DISTINCT CustomerID) FROM invoice_lines "
                          "WHERE Country IS NOT NULL GROUP BY Country", d))
    got = {r["Country"]: r["customers"] for r in
           invoices.approx_distinct_customers_by_country(spark, d).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) <= 0.05 * v + 0.5


@pytest.mark.parametrize("job, whole", [
    (invoices.upsert_invoice_totals, invoices.invoice_summary_of),
    (customers.customer_country_history, lambda lines: customers.country_runs(customers.seen_countries(lines))),
    (customers.customer_latest_country, lambda lines: customers.latest_country_of(lines).drop("last_invoice"))])
def test_late_lines_reach_the_stored_table(spark, data_root, tmp_path, job, whole):
    src = spark.read.parquet(os.path.join(data_root, "sf0.001", "invoice_lines.parquet"))
    d, store = str(tmp_path), str(tmp_path / "store")
    table = os.path.join(d, "invoice_lines.parquet")
    late = "InvoiceDate LIKE '%0' OR CustomerID % 7 = 0"
    src.where(f"NOT coalesce({late}, false)").write.parquet(table)
    job(spark, d, location=store)
    src.where(late).write.mode("append").parquet(table)
    os.makedirs(os.path.join(store, "state", "v2", "files"))  # a run that stopped while writing
    for _ in range(2):
        assert_same_rows(job(spark, d, location=store).collect(), [tuple(r) for r in whole(src).collect()])
    assert sorted(os.listdir(os.path.join(store, "state"))) == ["v1", "v2", "v3"]


def test_a_small_delivery_reads_and_writes_only_what_it_touches(spark, tmp_path):
    columns = "InvoiceNo string, StockCode string, Description string, Quantity long, InvoiceDate string, UnitPrice double, CustomerID long, Country string"
    line = lambda number, price: (f"i{number}", "s", "d", 2, f"2025-01-{1 + number % 20:02} 10:00:00", price, number, "UK")
    d, store = str(tmp_path), str(tmp_path / "store")
    table = os.path.join(d, "invoice_lines.parquet")
    spark.createDataFrame([line(n, 1.0) for n in range(300)], columns).write.parquet(table)
    job = lambda: invoices.upsert_invoice_totals(spark, d, location=store)
    assert job().count() == 300
    spark.createDataFrame([line(7, 5.0), line(7, None), line(999, 1.0)], columns).coalesce(1).write.mode("append").parquet(table)
    parts = lambda: {os.path.join(top, name): os.stat(os.path.join(top, name)).st_mtime_ns for top, _, names in os.walk(os.path.join(store, "rows")) for name in names if name.endswith(".parquet")}
    before = parts()
    want = {"i7": (12.0, 3, 7), "i999": (2.0, 1, 999), "i8": (2.0, 1, 8)}
    got = {r.InvoiceNo: tuple(r)[1:] for r in job().collect()}
    assert len(got) == 301 and {key: got[key] for key in want} == want
    added = parts().keys() - before.keys()
    assert before.items() <= parts().items() and 1 <= len({os.path.dirname(path) for path in added}) <= 2
    shutil.rmtree(table)  # a changed delivery starts anew
    spark.createDataFrame([line(1, 4.0)], columns).write.parquet(table)
    assert [tuple(r) for r in job().collect()] == [("i1", 8.0, 1, 1)]


def test_country_history_grows_incrementally(spark, data_root, tmp_path):
    from pyspark.sql import functions as F
    from shopkeep.functions.dates import invoice_time
    src = spark.read.parquet(os.path.join(data_root, "sf0.001", "invoice_lines.parquet"))
    early_dir, all_dir = str(tmp_path / "early"), str(tmp_path / "all")
    src.where(invoice_time() < F.lit("2025-10-01").cast("timestamp_ntz")) \
        .write.parquet(os.path.join(early_dir, "invoice_lines.parquet"))
    src.write.parquet(os.path.join(all_dir, "invoice_lines.parquet"))
    store = str(tmp_path / "history")
    customers.customer_country_history(spark, early_dir, location=store)
    merged = customers.customer_country_history(spark, all_dir, location=store).collect()
    rerun = customers.customer_country_history(spark, all_dir, location=store).collect()
    whole = customers.country_runs(customers.seen_countries(src)).collect()
    assert_same_rows(merged, [tuple(r) for r in whole])
    assert_same_rows(rerun, [tuple(r) for r in whole])


def test_baskets_are_shuffled_once_by_invoice(spark):
    lines = spark.createDataFrame([("1", "A", 1), ("1", "A", 2), ("1", "B", 1), ("C2", "A", 1)], "InvoiceNo string, StockCode string, Quantity long")
    sizes = products.basket_lines(lines).groupBy("InvoiceNo").count()
    _, *shuffled = sizes._jdf.queryExecution().executedPlan().toString().split("Exchange")
    assert len(shuffled) == 1 and "HashAggregate" not in shuffled[0]
    assert [tuple(r) for r in sizes.collect()] == [("1", 2)]
