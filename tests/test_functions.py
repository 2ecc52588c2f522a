"""Column expressions: date reading, text cleaning, scores and figures."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopkeep.functions import text as T
from shopkeep.functions.dates import invoice_time, parse_local_time

DATES = ["1/1/2025 14:56", "12/31/2025 9:05", "01/02/2025 04:05", "2025-02-30 10:00:00",
         "2025-01-05 10:00:00", " 2025-01-05 10:00:00", "N/A", "", None, "1/1/2025 14:5",
         "13/1/2025 10:00", "2/29/2024 1:00", "2/29/2025 1:00", "1/1/2025 24:00",
         "2025-01-05 10:00:60", "31/12/2025 10:00", "2025-1-5 10:00:00", "TBC"]


def test_invoice_time_matches_the_strict_parser(spark):
    df = spark.createDataFrame([(v,) for v in DATES], "s string")
    rows = df.select("s", invoice_time("s").alias("a"), parse_local_time("s").alias("b")).collect()
    assert [r for r in rows if r["a"] != r["b"]] == []
    got = {r["s"]: r["a"] for r in rows}
    assert str(got["1/1/2025 14:56"]) == "2025-01-01 14:56:00"
    assert got["2025-02-30 10:00:00"] is None and got["2/29/2024 1:00"] is not None
    assert got[" 2025-01-05 10:00:00"] is None and got["1/1/2025 24:00"] is None


def test_invoice_time_is_zone_free(spark):
    prev = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.createDataFrame([("3/9/2025 2:30",)], "s string").select(
            invoice_time("s").cast("string").alias("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)
    assert row["t"] == "2025-03-09 02:30:00"


# Whitespace a review may carry: tabs, newlines, separators, no-break and ideographic spaces.
WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0        　"


@settings(max_examples=40, deadline=None)
@given(st.text(alphabet=st.sampled_from(list(WS) + list("ab.é​")), max_size=30))
def test_normalize_whitespace_matches_python(spark, s):
    got = spark.createDataFrame([(s,)], "s string").select(
        T.normalize_whitespace("s").alias("c")).first()["c"]
    assert got == " ".join(s.split())


def test_length_score(spark):
    rows = [("very good",), (None,), ("x" * 1500,), ("",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r["s"] for r in df.select(T.length_score("t").alias("s")).collect()]
    assert got == [pytest.approx(0.009), 0.5, 1.0, 0.0]


FIGURES = [
    ("Fiscal Year: 2023 Revenue: $1,200.50 Net Income: $300", "2023", "1200.50", "300"),
    ("REVENUE 1,000.25. Gross profit 9 net income 4", None, "1000.25.", "9"),
    ("Revenue, costs. Revenue: 7", None, "", None),
    ("Revenue was $5 and profit: -2", None, None, None),
    ("nonprofit 12 midyear 20245", "2024", None, "12"),
    ("Revenue: $4.2 million", None, "4.2", None),
    ("", None, None, None),
    ("Revenue: 1" + "2 notes", None, "12", None),
    ("FISCAL　YEAR:\t2025 revenue :: $7", "2025", "7", None),
]


def test_figures_from_report_text(spark):
    df = spark.createDataFrame([(t,) for t, *_ in FIGURES], "t string")
    got = df.select(T.extract_year("t"), T.extract_revenue("t"), T.extract_profit("t")).collect()
    assert [tuple(r) for r in got] == [tuple(f[1:]) for f in FIGURES]


def test_normalize_name():
    assert T.normalize_name("Unit  Count") == "unit__count"
    assert T.normalize_name("InvoiceNo") == "invoiceno"
