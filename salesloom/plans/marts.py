"""Curated marts over the global orders.

The marts cover all global orders whatever their shipping status, and sum
``total_price_usd`` exactly (decimal arithmetic), so the brand, country and
quarter marts share one grand total.  Each aggregate is a partial
(map-side) aggregation followed by one shuffle on its grouping keys; the
delivered mart is a filter that Spark pushes into the Parquet scan of the
written global table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom import schemas
from salesloom.plans import job
from salesloom.functions import order_day, quantity_number, quarter_label
from salesloom.operators.dedup import ascending_row
from salesloom.plans.conform import (
    SURVIVOR_ORDER_SQL, build_global_orders, conformed_with_lineage, global_orders_with, stored_orders,
)
from salesloom.sources import Landing, Warehouse
from salesloom.sources.feeds import read_load_log

MART_TABLES = {
    "delivered": "global_sales_order_delivered",
    "brand": "global_sales_order_brand",
    "country": "global_sales_order_country",
    "quarter": "global_sales_order_quarter",
}


def delivered(orders: DataFrame) -> DataFrame:
    """Orders whose shipping status is exactly ``Delivered``."""
    return orders.where(F.col("shipping_status") == "Delivered").select(*schemas.GLOBAL_COLUMNS)


def by_brand(orders: DataFrame) -> DataFrame:
    return orders.groupBy("mobile_brand", "mobile_model").agg(
        F.sum("total_price_usd").alias("total_sales_amount"),
        F.count("order_id").alias("total_orders"),
        F.sum(quantity_number("quantity")).alias("total_quantity"),
    )


def by_country(orders: DataFrame) -> DataFrame:
    return orders.groupBy("country").agg(F.sum("total_price_usd").alias("total_sales_amount"))


def by_quarter(orders: DataFrame) -> DataFrame:
    day = order_day("order_date")
    return (orders
            .select(F.year(day).alias("year"), quarter_label(day).alias("quarter"),
                    quantity_number("quantity").alias("units"), "total_price_usd")
            .groupBy("year", "quarter")
            .agg(F.sum("units").alias("total_sales_volume"),
                 F.sum("total_price_usd").alias("total_sales_amount")))


MARTS = {"delivered": delivered, "brand": by_brand, "country": by_country, "quarter": by_quarter}


def _write_mart(spark: SparkSession, landing_dir: str, kind: str) -> DataFrame:
    mart = MARTS[kind](stored_orders(spark, landing_dir))
    return Warehouse.of(spark).overwrite(mart, "curated", MART_TABLES[kind])


@job
def delivered_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Mart of delivered orders: every column of the global orders whose
    shipping status is exactly ``Delivered``."""
    return _write_mart(spark, landing_dir, "delivered")


@job
def sales_by_brand(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Mart of sales, order count and units per mobile brand and model."""
    return _write_mart(spark, landing_dir, "brand")


@job
def sales_by_country(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Mart of total sales in US dollars per country."""
    return _write_mart(spark, landing_dir, "country")


@job
def sales_by_quarter(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Mart of units and sales in US dollars per calendar year and quarter."""
    return _write_mart(spark, landing_dir, "quarter")


def publish_marts(spark: SparkSession, orders: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the four marts from ``orders``; one row per mart with its row
    count and sales total."""
    tables = warehouse.overwrite_all([(MARTS[kind](orders), "curated", table) for kind, table in MART_TABLES.items()])
    results = []
    for (kind, table), written in zip(MART_TABLES.items(), tables):
        amount = "total_price_usd" if kind == "delivered" else "total_sales_amount"
        row = written.agg(F.count(F.lit(1)).alias("n"), F.sum(amount).alias("s")).first()
        results.append((table, row["n"], row["s"]))
    return spark.createDataFrame(results, "mart string, row_count bigint, total_sales_amount decimal(38,6)")


@job
def curated_marts_build(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build the global order table, then publish the delivered, brand,
    country and quarter marts from it."""
    wh = Warehouse.of(spark)
    orders = build_global_orders(spark, landing_dir, wh)
    return publish_marts(spark, orders, wh)


def restatements(conformed: DataFrame, load_log: DataFrame) -> DataFrame:
    """Quarterly sales from the files logged as done against those from all
    files.  One aggregation per order picks the surviving copy of each side."""
    done = load_log.where("status = 'done'").select("source_file", F.lit(True).alias("done")).distinct()
    row = ascending_row(schemas.SURVIVOR_ORDER)
    orders = (conformed.join(done, "source_file", "left").groupBy("unique_order_id")
              .agg(F.expr(f"min({row})").alias("refreshed"), F.expr(f"min(CASE WHEN done THEN {row} END)").alias("published")))
    sides = orders.select(F.expr("""inline(array(
        struct(true AS fresh, published IS NULL AS added, refreshed.order_date, refreshed.total_price_usd AS amount),
        struct(false AS fresh, published IS NULL AS added, published.order_date, published.total_price_usd AS amount)))"""))
    day = order_day("order_date")
    totals = (sides.where("fresh OR NOT added")
              .groupBy(F.year(day).alias("year"), quarter_label(day).alias("quarter"))
              .agg(F.expr("count_if(NOT fresh)").alias("published_orders"), F.expr("count_if(fresh)").alias("refreshed_orders"),
                   F.expr("count_if(fresh AND added)").alias("added_orders"),
                   F.expr("sum(CASE WHEN NOT fresh THEN amount END)").alias("published_amount"),
                   F.expr("sum(CASE WHEN fresh THEN amount END)").alias("refreshed_amount")))
    return totals.withColumn("amount_change", F.expr(
        "CAST(coalesce(refreshed_amount, 0) - coalesce(published_amount, 0) AS DECIMAL(38,6))"))


@job
def quarter_restatements(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How files that landed since the last completed load change the
    quarterly sales already published."""
    return restatements(conformed_with_lineage(spark, landing_dir), read_load_log(spark, Landing(landing_dir)))


# ---------------------------------------------------------------- DuckDB SQL stating each result

ORDER_DAY_SQL = """CASE
  WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE)
  WHEN regexp_full_match(order_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(order_date, '%d-%m-%Y') AS DATE)
  WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(order_date, '%d/%m/%Y') AS DATE)
END"""

DELIVERED_ORDERS_SQL = global_orders_with() + "SELECT * FROM global_orders WHERE shipping_status = 'Delivered'"
SALES_BY_BRAND_SQL = global_orders_with() + """
SELECT mobile_brand, mobile_model, sum(total_price_usd) AS total_sales_amount,
       count(order_id) AS total_orders, sum(TRY_CAST(trim(quantity) AS DOUBLE)) AS total_quantity
FROM global_orders GROUP BY ALL"""
SALES_BY_COUNTRY_SQL = global_orders_with() + """
SELECT country, sum(total_price_usd) AS total_sales_amount FROM global_orders GROUP BY ALL"""
SALES_BY_QUARTER_SQL = global_orders_with(f"dated AS (SELECT *, {ORDER_DAY_SQL} AS d FROM global_orders)") + """
SELECT CAST(year(d) AS INTEGER) AS year, 'Q' || quarter(d) AS quarter,
       sum(TRY_CAST(trim(quantity) AS DOUBLE)) AS total_sales_volume,
       sum(total_price_usd) AS total_sales_amount
FROM dated GROUP BY ALL"""

QUARTER_RESTATEMENTS_SQL = global_orders_with(f"""
published AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY unique_order_id ORDER BY {SURVIVOR_ORDER_SQL}) AS rn FROM conformed
    WHERE source_file IN (SELECT source_file FROM load_log WHERE status = 'done'))
  WHERE rn = 1),
sides AS (
  SELECT {ORDER_DAY_SQL} AS d, total_price_usd AS old, NULL AS new, 1 AS p, 0 AS r, 0 AS a FROM published
  UNION ALL
  SELECT {ORDER_DAY_SQL}, NULL, total_price_usd, 0, 1,
         CASE WHEN unique_order_id IN (SELECT unique_order_id FROM published) THEN 0 ELSE 1 END FROM global_orders)""") + """
SELECT year(d) AS year, 'Q' || quarter(d) AS quarter, sum(p) AS published_orders, sum(r) AS refreshed_orders,
       sum(a) AS added_orders, sum(old) AS published_amount, sum(new) AS refreshed_amount,
       coalesce(sum(new), 0) - coalesce(sum(old), 0) AS amount_change
FROM sides GROUP BY ALL"""
