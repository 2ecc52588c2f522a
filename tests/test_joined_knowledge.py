"""Jobs that bring several deliveries together, and cancellations matched to purchases."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from shopkeep.plans import cancellations, csv_datasets, customers, products
from shopkeep.sources.tables import INVOICE_SCHEMA


def taken_back(lines):
    """Brute force: a pile of purchases per customer and code."""
    events = {}
    for invoice, code, _, quantity, date, _, customer, _ in lines:
        cancels = invoice.startswith("C")
        if customer is not None and (quantity < 0 if cancels else quantity > 0):
            event = events.setdefault((customer, code, cancels, invoice), [0, []])
            event[0] += abs(quantity)
            if date is not None:
                event[1].append(date)
    returned, unmatched, piles = {}, {}, {}
    timed = [(min(dates), cancels, invoice, customer, code, size)
             for (customer, code, cancels, invoice), (size, dates) in events.items() if dates]
    for _, cancels, invoice, customer, code, size in sorted(timed):
        pile = piles.setdefault((customer, code), [])
        if not cancels:
            returned[customer, invoice, code] = (size, 0)
            pile.append([invoice, size])
            continue
        while size and pile:
            part = min(size, pile[-1][1])
            bought, back = returned[customer, pile[-1][0], code]
            returned[customer, pile[-1][0], code] = (bought, back + part)
            size, pile[-1][1] = size - part, pile[-1][1] - part
            if not pile[-1][1]:
                pile.pop()
        if size:
            unmatched[customer, invoice, code] = size
    return returned, unmatched


def test_cancellations_take_back_the_latest_purchases(spark, tmp_path):
    draw = random.Random(5)  # made-up invoice lines with ties, repeats and gaps
    lines = []
    for _ in range(1500):
        cancels = draw.random() < 0.45
        lines.append((f"{'C' if cancels else ''}{draw.randrange(400)}", draw.choice("AB"), None,
                      draw.randint(-6, 6) if draw.random() < 0.1 else draw.randint(1, 6) * (-1 if cancels else 1),
                      None if draw.random() < 0.05 else f"2024-01-{draw.randint(1, 28):02} 10:00:00", 1.0,
                      draw.choice([None, 1, 2, 3]), "France"))
    spark.createDataFrame(lines, INVOICE_SCHEMA).write.parquet(f"{tmp_path}/invoice_lines.parquet")
    got = cancellations.match_cancellations(spark, str(tmp_path), out_dir=f"{tmp_path}/out").collect()
    returned, unmatched = taken_back(lines)
    assert {(r["CustomerID"], r["InvoiceNo"], r["StockCode"]): (r["bought"], r["returned"]) for r in got} == returned
    assert {tuple(r)[:3]: r["unmatched"] for r in spark.read.parquet(f"{tmp_path}/out/unmatched").collect()} == unmatched
    assert unmatched and any(back for _, back in returned.values())


def test_files_with_the_same_columns_become_one_table(spark, tmp_path):
    files = [("a.csv", "id,v,w\n1,2.5,x\n1,2.5,x\n2,NA,y\n"), ("b.csv", "W,id,V\nx,1,2.5\nz,3,4\n"), ("c.csv", "v,w,id\n"),
             ("n.csv", "n,big\n1,99999999999999999999\n,2\n9007199254740993,3\n"), ("bare.csv", "q\n"), ("bad.csv", "a\n1,2\n")]
    got = csv_datasets.merge_csv_frame(spark.createDataFrame(files, "file_name string, content string"), str(tmp_path))
    assert sorted(map(tuple, got.collect())) == [
        ("big,n", "big", "STRING", 0, 1, 3), ("big,n", "n", "DOUBLE", 1, 1, 3),
        ("id,v,w", "id", "BIGINT", 0, 3, 3), ("id,v,w", "v", "DOUBLE", 1, 3, 3), ("id,v,w", "w", "STRING", 0, 3, 3),
        ("q", "q", "STRING", 0, 1, 0)]
    tables = {tuple(t.columns): t for t in (spark.read.parquet(str(p)) for p in tmp_path.glob("dataset=*"))}
    assert {tuple(r) for r in tables["id", "v", "w"].collect()} == {(1, 2.5, "x"), (2, None, "y"), (3, 4.0, "z")}
    assert {r["n"] for r in tables["big", "n"].collect()} == {1, None, 9007199254740993}


def test_customers_and_stock_from_all_sources(spark, tmp_path):
    # Made-up deliveries: a wholesale customer, one known only by email, late and unreadable counts.
    lines = [("1", "S1", None, 90, "2024-03-31 10:00:00", 2.0, 7, None), ("1", "S1", None, 90, "2024-01-02 10:00:00", 2.0, 7, None),
             ("C2", "S1", None, -45, "2024-03-01 09:00:00", 2.0, 7, None), ("3", "S1", None, 50, "2024-01-01 23:59:00", None, None, None),
             ("4", "S2", None, 5, "no date", None, 8, None)]
    files = [("a.csv", "Customer ID,Email\n7,old@x\n7,\n9,nine@x\nx9,no@x\n"), ("b.csv", "email,customer id\nnew@x,007\n"),
             ("s.csv", "SKU,Warehouse,On Hand,Last Counted\nS1,N,10,2024-01-01 08:00\nS1,N,20,2024-01-02 08:00\nS1,M,115,2024-01-01 08:00\n"
                       "S1,M,1.5,2024-02-01 08:00\nS2,N,4,2024-01-01 08:00\nS2,N,9,soon\n")]
    review = json.dumps([{"review_id": 1, "stock_code": "S1", "customer_id": 7, "rating": 5, "review_text": "fine", "review_date": None}])
    for name, rows, schema in [
            ("invoice_lines", lines, INVOICE_SCHEMA), ("csv_files", files, "file_name string, content string"),
            ("order_exports", [(1, 7), (1, 7), (2, 7), (3, None)], "order_id long, customer_id long"),
            ("review_files", [("r.json", review)], "file_name string, content string")]:
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    stock = {r["sku"]: tuple(r)[1:] for r in products.stock_days_left(spark, str(tmp_path)).collect()}
    assert stock == {"S1": (135, 135, 90.0), "S2": (4, 0, None)}
    got = {r["customer_id"]: tuple(r)[1:] for r in customers.customer_profile(spark, str(tmp_path)).orderBy(F.col("customer_id")).collect()}
    assert got == {7: (1, 270.0, 2, 1, "new@x"), 8: (1, 0.0, 0, 0, None), 9: (0, 0.0, 0, 0, "nine@x")}
