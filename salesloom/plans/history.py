"""Customers with their history: name and address as known on each date.

A customer is a country and contact number.  Orders are first reduced to one
row per customer and day, so that a buyer with any number of orders has at
most one row per day where they are put in order.  Each order's own day is
among them, so the fact finds its version by equality, without comparing it
with all validity ranges of its customer.

An order that arrives late can change what was known on every later day.
Its customer's versions are then made anew; all other customers keep theirs.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesloom.functions import normalized_name, order_day
from salesloom.plans import job
from salesloom.plans.conform import build_global_orders
from salesloom.plans.star import DIMENSIONS, dimension, fact
from salesloom.sources import Warehouse

CUSTOMER = ["country", "contact_number"]
DETAILS = ["customer_name", "delivery_address"]
VERSIONS = ("curated", "dim_customer_versions")
DAYS = ("curated", "dim_customer_days")


def customer_days(orders: DataFrame) -> DataFrame:
    """Per customer and day with an order: the details known on it, the
    number of orders, and the version that it belongs to."""
    dated = orders.where("contact_number IS NOT NULL").select(
        *CUSTOMER, *DETAILS, "unique_order_id", order_day("order_date").alias("day")).where("day IS NOT NULL")
    latest = [F.max(F.when(F.col(c).isNotNull(), F.struct("unique_order_id", c)))[c].alias(c) for c in DETAILS]
    days = dated.groupBy(*CUSTOMER, "day").agg(*latest, F.count(F.lit(1)).alias("orders"))
    by_day = Window.partitionBy(*CUSTOMER).orderBy("day")
    known = days.select(*CUSTOMER, "day", "orders", *[F.last(c, ignorenulls=True).over(by_day).alias(c) for c in DETAILS])
    # One text for both details, in which NULL differs from every text.
    told = F.to_json(F.struct(*[normalized_name(F.col(c)).alias(c) for c in DETAILS]))
    changed = ~F.lag("told").over(by_day).eqNullSafe(F.col("told"))
    return (known.withColumn("told", told).withColumn("changed", changed.cast("int"))
            .withColumn("version", F.sum("changed").over(by_day).cast("int")).drop("told", "changed"))


def customer_versions(days: DataFrame) -> DataFrame:
    """One row per customer and version, valid until the day before the
    next; the last has no end."""
    versions = days.groupBy(*CUSTOMER, "version").agg(
        F.min(F.struct("day", *DETAILS)).alias("first"), F.sum("orders").alias("orders"))
    following = F.lead("first.day").over(Window.partitionBy(*CUSTOMER).orderBy("version"))
    return versions.select(*CUSTOMER, "version", *[f"first.{c}" for c in DETAILS], F.col("first.day").alias("valid_from"),
                           F.date_sub(following, 1).alias("valid_to"), "orders")


def build_history(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Write the customers' days and versions from all orders."""
    days = warehouse.overwrite(customer_days(orders), *DAYS)
    return warehouse.overwrite(customer_versions(days), *VERSIONS)


def correct_history(warehouse: Warehouse, orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Make anew the history of the customers of changed orders (rows that
    joined or left the global ``orders``), late ones included."""
    touched = warehouse.overwrite(changes.select(*CUSTOMER).where("contact_number IS NOT NULL").distinct(),
                                  "curated", "customers_to_correct")
    days = customer_days(orders.join(touched, CUSTOMER, "left_semi"))
    for table, fresh in ((DAYS, days), (VERSIONS, None)):
        old = warehouse.read(*table)
        fresh = customer_versions(written.join(touched, CUSTOMER, "left_semi")) if fresh is None else fresh
        written = warehouse.overwrite(old.join(touched, CUSTOMER, "left_anti").select(*old.columns).unionByName(fresh), *table)
    return written


def versioned_fact(orders: DataFrame, dims: dict, days: DataFrame) -> DataFrame:
    """The sales fact with the customer version valid on each order's date;
    NULL for orders without a date."""
    dated = orders.withColumn("day", order_day("order_date"))
    versions = days.select(*CUSTOMER, "day", F.col("version").alias("customer_version"))
    return fact(dated.join(versions, [*CUSTOMER, "day"], "left"), dims, keep=("customer_version",))


@job
def customer_history_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write the customer dimension with its history and the sales fact with
    the version valid on each order's date; returns the versions."""
    warehouse = Warehouse.of(spark)
    orders = build_global_orders(spark, landing_dir, warehouse)
    versions = build_history(warehouse, orders)
    dims = dict(zip(DIMENSIONS, warehouse.overwrite_all([(dimension(orders, name), "curated", name) for name in DIMENSIONS])))
    warehouse.overwrite(versioned_fact(orders, dims, warehouse.read(*DAYS)), "curated", "fct_sales_order_versioned")
    return versions
