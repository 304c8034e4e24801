"""Tables for analysts: every layer under names that SQL can use, and the
orders without personal data."""

import hashlib
import hmac
import secrets

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom import schemas
from salesloom.plans import job
from salesloom.plans.conform import global_orders
from salesloom.plans.marts import MART_TABLES
from salesloom.plans.raw import RAW_TABLES
from salesloom.plans.refresh import refresh
from salesloom.plans.star import DIMENSIONS
from salesloom.sources import Landing, Warehouse

# (layer, table name, name of the warehouse table behind it)
NAMED_TABLES = [
    *[("raw", table.removeprefix("raw_"), table) for table in RAW_TABLES.values()],
    *[("transformed", table, table) for table in ("global_sales_order", "global_sales_order_deduped")],
    *[("curated", table, table) for table in (*DIMENSIONS, "fct_sales_order", *MART_TABLES.values())],
]


@job
def named_tables_publish(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Refresh every layer and publish its tables as ``layer.table_name``;
    one row per table with the rows read back by that name.  Names last as
    long as the session's catalog: for good with a metastore."""
    wh = Warehouse.of(spark)
    refresh(spark, Landing(landing_dir), wh)
    counts = []
    for layer, name, stored in NAMED_TABLES:
        wh.publish(layer, stored, name)
        counts.append((layer, name, spark.table(f"{layer}.{name}").count()))
    return spark.createDataFrame(counts, "layer string, table_name string, row_count bigint")


# ---------------------------------------------------------------- orders without personal data

# Spark hides settings with "secret" in their name in its logs.
SECRET_CONF = "spark.salesloom.pseudonym.secret"
PERSONAL = ["customer_name", "contact_number", "delivery_address"]
PSEUDONYMISED_COLUMNS = ["unique_order_id", "country", "customer_token", *[
    c for c in schemas.GLOBAL_COLUMNS
    if c not in (*PERSONAL, "order_id", "insert_dts", "unique_order_id", "country")]]


def pseudonymised(orders: DataFrame, secret: str) -> DataFrame:
    """``orders`` with a keyed hash (HMAC-SHA256) in place of the customer.

    The hash is a pandas UDF because a SQL expression would hold the secret
    as a literal, which Spark writes to plans and event logs."""
    key = secret.encode()

    @F.pandas_udf("string")
    def customer_token(customers: pd.Series) -> pd.Series:
        return customers.map(lambda c: hmac.new(key, c.encode(), hashlib.sha256).hexdigest())

    # JSON leaves NULL fields out, so NULL and empty text differ.
    customer = F.to_json(F.struct(*schemas.CUSTOMER_ATTRS), {"ignoreNullFields": "true"})
    return orders.withColumn("customer_token", customer_token(customer)).select(*PSEUDONYMISED_COLUMNS)


@job
def pseudonymised_orders(spark: SparkSession, landing_dir: str, secret: str | None = None) -> DataFrame:
    """Publish the global orders with a token for each customer instead of
    name, number and address.

    The secret comes from the argument or ``spark.salesloom.pseudonym.secret``.
    Without one, a random secret serves this run alone: its tokens follow
    customers within the table, not from one run to the next."""
    secret = secret or spark.conf.get(SECRET_CONF, None) or secrets.token_hex(32)
    return Warehouse.of(spark).overwrite(pseudonymised(global_orders(spark, landing_dir), secret),
                                         "curated", "pseudonymised_sales_order")
