"""Documents and values that are legal but unusual must not stop or change a job.

All texts here are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from shopkeep.functions.dates import hour_of, invoice_time
from shopkeep.functions.text import extract_profit, extract_revenue, extract_year
from shopkeep.plans import loads
from shopkeep.plans.csv_datasets import merge_csv_frame
from shopkeep.plans.loads import exact_value


def test_figures_after_a_wide_gap(spark):
    gap = " \t:\u3000" * 20_000
    row = spark.createDataFrame([(f"Revenue{gap}$1,234.5 Profit{gap}7 Fiscal Year{gap}2025",)], "t string").select(
        extract_revenue("t"), extract_profit("t"), extract_year("t")).first()
    assert tuple(row) == ("1234.5", "7", "2025")


def test_a_line_break_after_a_value_is_part_of_it(spark):
    row = spark.createDataFrame([("5\n", "1/2/2025 3:04\n", "2025-01-02 03:04:05\n")], "n string, a string, b string").select(
        exact_value(F.col("n")), invoice_time("a"), invoice_time("b")).first()
    assert tuple(row) == (None, None, None)


def test_hours_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        row = spark.createDataFrame([("3/30/2025 1:15",)], "d string").select(hour_of(invoice_time("d")).cast("string")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row[0] == "2025-03-30 01:00:00"
