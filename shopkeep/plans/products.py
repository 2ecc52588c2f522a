"""Product analytics over invoice lines.

Returns per stock code, best sellers per country, the usual price, products
bought together (pairs above a support threshold) and groups of products
linked through shared invoices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopkeep.functions.dates import invoice_time
from shopkeep.functions.money import is_cancellation
from shopkeep.functions.text import normalize_whitespace
from shopkeep.operators.components import connected_components
from shopkeep.operators.cooccurrence import pair_counts
from shopkeep.plans.landing_csv import csv_files
from shopkeep.plans.sales import top_k
from shopkeep.session import cut_lineage
from shopkeep.sources.csv_text import DECIMAL_TEXT, INTEGER_TEXT, parse_files, records_with
from shopkeep.sources.tables import invoice_lines


def product_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity sold and cancelled per stock code, and the return rate."""
    lines = invoice_lines(spark, data_dir)
    cancel = F.coalesce(is_cancellation(), F.lit(False))
    agg = lines.groupBy("StockCode").agg(
        F.coalesce(F.sum(F.when(~cancel & (F.col("Quantity") > 0), F.col("Quantity"))), F.lit(0))
        .cast("bigint").alias("sold"),
        F.coalesce(F.sum(F.when(cancel, -F.col("Quantity"))), F.lit(0)).cast("bigint").alias("cancelled"))
    return agg.select("StockCode", "sold", "cancelled",
                      F.when(F.col("sold") != 0, F.col("cancelled") / F.col("sold")).alias("return_rate"))


def top_products_by_country(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k best-selling descriptions per country by net quantity.

    Lines are first summed per (country, description), a bounded table, so
    the per-country window ranks summaries rather than lines.
    """
    lines = invoice_lines(spark, data_dir)
    per = (lines.where(F.col("Country").isNotNull() & F.col("Description").isNotNull())
           .groupBy("Country", "Description")
           .agg(F.sum("Quantity").cast("bigint").alias("quantity")))
    w = Window.partitionBy("Country").orderBy(F.col("quantity").desc(), F.col("Description").asc())
    return (per.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("Country", "rank", "Description", "quantity"))


def product_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price range, distinct prices, usual (most frequent) price and line count
    per stock code, from lines with a positive price."""
    lines = invoice_lines(spark, data_dir).where(F.col("UnitPrice") > 0)
    per_price = lines.groupBy("StockCode", "UnitPrice").agg(F.count(F.lit(1)).alias("n"))
    return (per_price.groupBy("StockCode").agg(
        F.min("UnitPrice").alias("min_price"),
        F.max("UnitPrice").alias("max_price"),
        F.count(F.lit(1)).alias("prices"),
        F.max(F.struct(F.col("n"), (-F.col("UnitPrice")).alias("neg"))).alias("best"),
        F.sum("n").alias("lines"))
        .select("StockCode", "min_price", "max_price", F.col("prices").cast("bigint"),
                (-F.col("best.neg")).alias("usual_price"), F.col("lines").cast("bigint")))


def basket_lines(lines: DataFrame) -> DataFrame:
    """Distinct (invoice, stock code) of purchase lines with a positive quantity.

    Lines are shuffled by invoice first: an invoice repeats few codes, so tasks
    that compared the lines they scan would hold nearly all of them.
    """
    return (lines.where(~F.coalesce(is_cancellation(), F.lit(True)) & (F.col("Quantity") > 0)
                        & F.col("StockCode").isNotNull())
            .select("InvoiceNo", "StockCode").repartition("InvoiceNo").distinct())


def product_pairs(spark: SparkSession, data_dir: str, min_invoices: int = 20) -> DataFrame:
    """Pairs of stock codes on at least ``min_invoices`` common invoices.

    Counts come from per-task co-occurrence matrices over the frequent codes
    (see ``operators.cooccurrence``), so no invoice ever expands into all its
    pairs as rows.
    """
    baskets = cut_lineage(basket_lines(invoice_lines(spark, data_dir)))
    considered = baskets.select(F.countDistinct("InvoiceNo")).first()[0]
    pairs = pair_counts(baskets, "InvoiceNo", "StockCode", min_invoices)
    return pairs.select(F.col("item_a").alias("code_a"), F.col("item_b").alias("code_b"),
                        F.col("count").cast("bigint").alias("invoices"),
                        (F.col("count") / F.lit(considered).cast("double")).alias("support"))


def product_co_purchase_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of stock codes linked by shared purchase invoices.

    The graph is bipartite (codes and invoices), so a large invoice is one
    node with many edges rather than a clique of pairs.
    """
    baskets = basket_lines(invoice_lines(spark, data_dir))
    comp = connected_components(baskets, left="StockCode", right="InvoiceNo")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select("StockCode", "component",
                                                F.col("size").cast("bigint"))


def approx_top_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k best-selling descriptions by quantity in one pass over the lines.

    Each task folds its lines into a hash table of partial sums (the
    map-side half of the aggregate), so only one small record per
    description and task crosses the shuffle.  Net quantities can be
    negative, which frequency sketches cannot bound, so the partial sums are
    kept exact; the result therefore meets any error bound.
    """
    lines = invoice_lines(spark, data_dir).where(F.col("Description").isNotNull())
    per = lines.groupBy("Description").agg(F.sum("Quantity").cast("bigint").alias("quantity"))
    return top_k(per, "quantity", "Description", k)


STOCK_COLUMNS = ["sku", "warehouse", "on_hand", "last_counted"]


def counted_stock(files: DataFrame) -> DataFrame:
    """``sku, on_hand`` over all warehouses, by each warehouse's latest count in the landed stock files."""
    counts = records_with(parse_files(files), STOCK_COLUMNS)
    usable = counts.where(F.col("sku").isNotNull() & F.col("warehouse").isNotNull()
                          & F.col("on_hand").rlike(INTEGER_TEXT) & F.col("on_hand").try_cast("bigint").isNotNull()
                          & F.col("last_counted").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\z")
                          & F.try_to_timestamp("last_counted", F.lit("yyyy-MM-dd HH:mm")).isNotNull())
    latest = usable.groupBy("sku", "warehouse").agg(
        F.max_by(F.col("on_hand").cast("bigint"), F.struct("last_counted", "file_name", "row")).alias("on_hand"))
    return latest.groupBy("sku").agg(F.sum("on_hand").alias("on_hand"))


def stock_days_left(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    """How long each product's counted stock lasts at the pace of the last ``days`` days of sales.

    ``days_left`` is null for products that did not sell on balance.
    """
    stock = counted_stock(csv_files(spark, data_dir))
    lines = invoice_lines(spark, data_dir).select("StockCode", "Quantity", F.to_date(invoice_time()).alias("day"))
    last = lines.agg(F.max("day")).first()[0]
    recent = lines.where(F.datediff(F.lit(last).cast("date"), "day") < days)
    sold = recent.groupBy(F.col("StockCode").alias("sku")).agg(F.sum("Quantity").alias("sold"))
    joined = stock.join(sold, "sku", "left").withColumn("sold", F.coalesce("sold", F.lit(0)).cast("bigint"))
    return joined.select("sku", "on_hand", "sold",
                         F.when(F.col("sold") > 0, F.col("on_hand") / (F.col("sold") / days)).alias("days_left"))


def sold_names(lines: DataFrame) -> DataFrame:
    """Per upper-case stock code, the description on most lines that sold something, and the total quantity."""
    spelled = lines.groupBy("StockCode", "Description").agg(F.count_if(F.col("Quantity") > 0).alias("n"), F.sum("Quantity").alias("quantity"))
    text = F.nullif(normalize_whitespace("Description"), F.lit(""))
    named = spelled.groupBy(F.upper("StockCode").alias("stock_code"), text.alias("name")).agg(F.sum("n").alias("n"), F.sum("quantity").alias("quantity"))
    best = F.when((F.col("n") > 0) & F.col("name").isNotNull(), F.struct((-F.col("n")).alias("rank"), "name"))
    return named.groupBy("stock_code").agg(F.min(best)["name"].alias("sold_name"), F.sum("quantity").cast("bigint").alias("quantity"))


def listed_products(files: DataFrame) -> DataFrame:
    """Per upper-case stock code, the latest description, price and category that the product files give."""
    records = records_with(parse_files(files), ["stock_code", "description", "unit_price", "category"])
    values = {"listed_name": F.nullif(normalize_whitespace("description"), F.lit("")), "category": F.col("category"),
              "list_price": F.when(F.col("unit_price").rlike(DECIMAL_TEXT), F.col("unit_price").try_cast("double"))}
    latest = [F.max(F.when(value.isNotNull(), F.struct("file_name", "row", value.alias("value"))))["value"].alias(name)
              for name, value in values.items()]
    return records.where("stock_code IS NOT NULL").groupBy(F.upper("stock_code").alias("stock_code")).agg(*latest)


def product_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """One name, category, list price and total quantity for each product sold or listed.

    Codes that differ only by case are one product.  Its name is the one most
    used in sales (the smallest of equally common ones), else the latest in the
    product files, from which price and category come too.
    """
    both = sold_names(invoice_lines(spark, data_dir)).join(listed_products(csv_files(spark, data_dir)), "stock_code", "full")
    return both.select("stock_code", F.coalesce("sold_name", "listed_name").alias("name"), "category", "list_price",
                       F.coalesce("quantity", F.lit(0)).alias("quantity"))


# ------------------------------------------------ reference SQL (DuckDB)

PRODUCT_RETURNS_SQL = """
SELECT StockCode,
  CAST(coalesce(sum(CASE WHEN NOT starts_with(InvoiceNo, 'C') AND Quantity > 0 THEN Quantity END), 0) AS BIGINT) AS sold,
  CAST(coalesce(sum(CASE WHEN starts_with(InvoiceNo, 'C') THEN -Quantity END), 0) AS BIGINT) AS cancelled,
  CASE WHEN coalesce(sum(CASE WHEN NOT starts_with(InvoiceNo, 'C') AND Quantity > 0 THEN Quantity END), 0) <> 0
       THEN coalesce(sum(CASE WHEN starts_with(InvoiceNo, 'C') THEN -Quantity END), 0)
            / sum(CASE WHEN NOT starts_with(InvoiceNo, 'C') AND Quantity > 0 THEN Quantity END) END AS return_rate
FROM invoice_lines GROUP BY StockCode
"""

TOP_PRODUCTS_BY_COUNTRY_SQL = """
SELECT Country, CAST(rank AS INTEGER) AS rank, Description, quantity FROM (
  SELECT Country, Description, CAST(sum(Quantity) AS BIGINT) AS quantity,
         row_number() OVER (PARTITION BY Country ORDER BY sum(Quantity) DESC, Description) AS rank
  FROM invoice_lines WHERE Country IS NOT NULL AND Description IS NOT NULL
  GROUP BY Country, Description) WHERE rank <= 3
"""

PRODUCT_PRICE_PROFILE_SQL = """
WITH p AS (SELECT StockCode, UnitPrice, count(*) AS n FROM invoice_lines WHERE UnitPrice > 0
           GROUP BY StockCode, UnitPrice)
SELECT StockCode, min(UnitPrice) AS min_price, max(UnitPrice) AS max_price, count(*) AS prices,
       arg_max(UnitPrice, (n, -UnitPrice)) AS usual_price, CAST(sum(n) AS BIGINT) AS lines
FROM p GROUP BY StockCode
"""

PRODUCT_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT InvoiceNo, StockCode FROM invoice_lines
           WHERE NOT starts_with(InvoiceNo, 'C') AND Quantity > 0 AND StockCode IS NOT NULL),
n AS (SELECT count(DISTINCT InvoiceNo) AS baskets FROM b)
SELECT x.StockCode AS code_a, y.StockCode AS code_b, count(*) AS invoices,
       count(*) / max(n.baskets) AS support
FROM b x JOIN b y ON x.InvoiceNo = y.InvoiceNo AND x.StockCode < y.StockCode, n
GROUP BY 1, 2 HAVING count(*) >= 20
"""

APPROX_TOP_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY quantity DESC, Description) AS INTEGER) AS rank,
       Description, quantity
FROM (SELECT Description, CAST(sum(Quantity) AS BIGINT) AS quantity
      FROM invoice_lines WHERE Description IS NOT NULL GROUP BY Description)
ORDER BY quantity DESC, Description LIMIT 10
"""


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of purchase invoices per count of distinct stock codes on them."""
    baskets = basket_lines(invoice_lines(spark, data_dir))
    sizes = baskets.groupBy("InvoiceNo").agg(F.count(F.lit(1)).alias("codes"))
    return sizes.groupBy("codes").agg(F.count(F.lit(1)).alias("invoices")).select(
        F.col("codes").cast("bigint"), F.col("invoices").cast("bigint"))


BASKET_SIZE_DISTRIBUTION_SQL = """
WITH b AS (SELECT DISTINCT InvoiceNo, StockCode FROM invoice_lines
           WHERE NOT starts_with(InvoiceNo, 'C') AND Quantity > 0 AND StockCode IS NOT NULL)
SELECT codes, count(*) AS invoices FROM (SELECT InvoiceNo, count(*) AS codes FROM b GROUP BY InvoiceNo)
GROUP BY codes
"""
