"""The curated star schema: a deduplicated copy of the global orders, four
dimensions with surrogate keys, and the sales fact.

Each dimension is rebuilt from empty on every run and written before the
fact reads it.  The fact swaps attributes for keys through four inner
equi-joins by plain equality, so an order with a NULL attribute matches no
member and is left out (it is listed by ``fact_orphans``).  Adaptive
execution broadcasts a dimension by its size in bytes; larger ones
(customers grow with the data) are joined by shuffle, where it splits the
partition of a hot customer.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom import schemas
from salesloom.plans import job
from salesloom.operators.dedup import keep_first_ascending
from salesloom.operators.keys import distinct_members, merge_insert_only, with_surrogate_key
from salesloom.plans.conform import build_global_orders, global_orders_with, stored_orders
from salesloom.sources import Landing, Warehouse
from salesloom.sources.feeds import read_dim_prior

DIMENSIONS = {
    "dim_product": ("product_key", schemas.PRODUCT_ATTRS),
    "dim_customer": ("customer_key", schemas.CUSTOMER_ATTRS),
    "dim_payment": ("payment_key", schemas.PAYMENT_ATTRS),
    "dim_promotion": ("promotion_key", schemas.PROMOTION_ATTRS),
}
# Attribute groups in the order a missing attribute is reported.
ATTRIBUTE_GROUPS = [
    ("customer", schemas.CUSTOMER_ATTRS),
    ("product", schemas.PRODUCT_ATTRS),
    ("payment", schemas.PAYMENT_ATTRS),
    ("promotion", schemas.PROMOTION_ATTRS),
]


def deduped_copy_of(orders: DataFrame) -> DataFrame:
    """One row per unique_order_id, all 23 columns as they are.  On the
    global orders (already one row per key) this keeps every row."""
    return keep_first_ascending(orders, ["unique_order_id"], schemas.SURVIVOR_ORDER).select(*schemas.GLOBAL_COLUMNS)


def copy_of_unique(orders: DataFrame) -> DataFrame:
    """``deduped_copy_of`` for orders that should have one row per key
    already.  A look at the keys alone confirms that, and then the wide rows
    are copied without a shuffle."""
    repeated = orders.groupBy("unique_order_id").count().where("count > 1")
    return deduped_copy_of(orders) if repeated.limit(1).count() else orders.select(*schemas.GLOBAL_COLUMNS)


def dimension(orders: DataFrame, name: str) -> DataFrame:
    key, attrs = DIMENSIONS[name]
    return with_surrogate_key(distinct_members(orders, attrs), key)


def _not_null_key(c: str) -> Column:
    return F.when(F.col(c).isNull(), F.raise_error(F.lit(f"fact load: {c} is NULL"))).otherwise(F.col(c))


def fact(orders: DataFrame, dims: dict, keep=()) -> DataFrame:
    """The sales fact from ``orders`` and the written ``dims``, with any
    ``keep`` columns of the orders."""
    joined = orders
    for name, (key, attrs) in DIMENSIONS.items():
        dim = dims[name]
        cond = [joined[a] == dim[a] for a in attrs]
        joined = joined.join(dim, cond, "inner").select(joined["*"], dim[key])
    return joined.select(
        _not_null_key("unique_order_id").alias("unique_order_id"),
        "order_date", "customer_key", "product_key", "payment_key", "promotion_key",
        F.trim("quantity").try_cast(schemas.WHOLE).alias("quantity"),
        F.col("price_per_unit_usd").cast(schemas.WHOLE).alias("price_per_unit"),
        F.col("total_price_usd").cast(schemas.WHOLE).alias("total_price"),
        F.col("order_amount_usd").cast(schemas.WHOLE).alias("order_amount"),
        F.col("tax").cast(schemas.WHOLE).alias("tax"),
        "payment_status", "shipping_status", "delivery_address", *keep,
    )


def orphans(orders: DataFrame) -> DataFrame:
    """Orders that no fact row holds: a NULL in some attribute group, named
    by the first such group."""
    missing = None
    for group, attrs in ATTRIBUTE_GROUPS:
        has_null = F.lit(False)
        for a in attrs:
            has_null = has_null | F.col(a).isNull()
        missing = F.when(has_null, F.lit(group)) if missing is None else missing.when(has_null, F.lit(group))
    return (orders.select("unique_order_id", missing.alias("missing"), "total_price_usd")
            .where(F.col("missing").isNotNull()))


def build_star(spark: SparkSession, orders: DataFrame, warehouse: Warehouse) -> dict:
    """Write the deduplicated copy, the four dimensions and then the fact;
    returns the written tables by name."""
    written = {}
    copy = warehouse.overwrite(copy_of_unique(orders), "transformed", "global_sales_order_deduped")
    written["global_sales_order_deduped"] = copy
    tables = warehouse.overwrite_all([(dimension(copy, name), "curated", name) for name in DIMENSIONS])
    dims = dict(zip(DIMENSIONS, tables))
    written.update(dims)
    written["fct_sales_order"] = warehouse.overwrite(fact(copy, dims), "curated", "fct_sales_order")
    return written


def table_counts(spark: SparkSession, written: dict) -> DataFrame:
    rows = [(name, df.count()) for name, df in written.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


@job
def star_schema_build(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build the global orders and the star schema on them; one row per
    written table with its row count."""
    wh = Warehouse.of(spark)
    orders = build_global_orders(spark, landing_dir, wh)
    return table_counts(spark, build_star(spark, orders, wh))


@job
def deduped_copy(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write the deduplicated copy of the global orders that the star
    schema reads."""
    wh = Warehouse.of(spark)
    orders = build_global_orders(spark, landing_dir, wh)
    return wh.overwrite(copy_of_unique(orders), "transformed", "global_sales_order_deduped")


def _dimension_query(name: str):
    def run(spark: SparkSession, landing_dir: str) -> DataFrame:
        return Warehouse.of(spark).overwrite(dimension(stored_orders(spark, landing_dir), name), "curated", name)
    return run


@job
def dim_product(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Product dimension: a surrogate key per distinct brand, model, color,
    RAM and memory combination sold."""
    return _dimension_query("dim_product")(spark, landing_dir)


@job
def dim_customer(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customer dimension: a surrogate key per distinct name, contact number
    and country (spelling variants are separate members)."""
    return _dimension_query("dim_customer")(spark, landing_dir)


@job
def dim_payment(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Payment dimension: a surrogate key per payment method and provider."""
    return _dimension_query("dim_payment")(spark, landing_dir)


@job
def dim_promotion(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Promotion dimension: a surrogate key per promotion code, ``NA``
    included."""
    return _dimension_query("dim_promotion")(spark, landing_dir)


@job
def fact_sales_order(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Sales fact: each global order with its four dimension keys and its
    amounts rounded to whole dollars, written after the dimensions."""
    wh = Warehouse.of(spark)
    orders = build_global_orders(spark, landing_dir, wh)
    return write_fact(orders, wh)[0]


def write_fact(orders: DataFrame, wh: Warehouse):
    """Write the four dimensions of ``orders`` (a written table, read once
    per dimension with only its columns), then the fact; returns the
    written fact and dimensions."""
    dims = dict(zip(DIMENSIONS, wh.overwrite_all([(dimension(orders, n), "curated", n) for n in DIMENSIONS])))
    return wh.overwrite(fact(orders, dims), "curated", "fct_sales_order"), dims


@job
def fact_orphans(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Global orders left out of the sales fact because an attribute is NULL."""
    return orphans(stored_orders(spark, landing_dir))


@job
def product_dim_merge(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Merge the products of the current global orders into the existing
    product dimension, inserting only new members with new keys above every
    existing key; existing rows and keys never change."""
    return merge_dimension(spark, Landing(landing_dir), stored_orders(spark, landing_dir), "dim_product")


def merge_dimension(spark: SparkSession, landing: Landing, orders: DataFrame, name: str) -> DataFrame:
    """Write the dimension an earlier run left with the new members of
    ``orders`` added under keys above all of its own."""
    key, attrs = DIMENSIONS[name]
    prior = read_dim_prior(spark, landing, name, key, attrs)
    max_key = prior.agg(F.max(key)).first()[0]
    new = merge_insert_only(distinct_members(orders, attrs), prior, key, attrs, max_key)
    return Warehouse.of(spark).overwrite(prior.unionByName(new), "curated", f"{name}_history")


@job
def star_schema_merge_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load the current global orders into the star schema an earlier run
    left: new members join the four dimensions, existing keys stay, and the
    fact is written with these keys.  Where a dimension holds a member more
    than once, its least key counts."""
    wh = Warehouse.of(spark)
    orders = build_global_orders(spark, landing_dir, wh)
    dims = {}
    for name, (key, attrs) in DIMENSIONS.items():
        merged = merge_dimension(spark, Landing(landing_dir), orders, name)
        dims[name] = merged.groupBy(*attrs).agg(F.min(key).alias(key))
    return wh.overwrite(fact(orders, dims), "curated", "fct_sales_order_history")


@job
def fact_sales_by_dimension(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Dashboard query on the star schema: whole-dollar sales, units and
    orders by product brand, customer country and promotion code."""
    wh = Warehouse.of(spark)
    facts, dims = write_fact(build_global_orders(spark, landing_dir, wh), wh)
    return sales_by_dimension(facts, dims)


def sales_by_dimension(facts: DataFrame, dims: dict) -> DataFrame:
    product = dims["dim_product"].select("product_key", "mobile_brand")
    customer = dims["dim_customer"].select("customer_key", "country")
    promotion = dims["dim_promotion"].select("promotion_key", "promotion_code")
    return (facts.join(product, "product_key").join(customer, "customer_key").join(promotion, "promotion_key")
            .groupBy("mobile_brand", "country", "promotion_code")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("quantity").cast(schemas.WHOLE).alias("quantity"),
                 F.sum("total_price").cast(schemas.WHOLE).alias("total_price")))


# ---------------------------------------------------------------- DuckDB SQL stating each result

FACT_ORPHANS_SQL = global_orders_with() + """
SELECT unique_order_id,
  CASE WHEN customer_name IS NULL OR contact_number IS NULL OR country IS NULL THEN 'customer'
       WHEN mobile_brand IS NULL OR mobile_model IS NULL OR mobile_color IS NULL
            OR mobile_ram IS NULL OR mobile_memory IS NULL THEN 'product'
       WHEN payment_method IS NULL OR payment_provider IS NULL THEN 'payment'
       WHEN promotion_code IS NULL THEN 'promotion' END AS missing,
  total_price_usd
FROM global_orders
WHERE customer_name IS NULL OR contact_number IS NULL OR country IS NULL
   OR mobile_brand IS NULL OR mobile_model IS NULL OR mobile_color IS NULL
   OR mobile_ram IS NULL OR mobile_memory IS NULL
   OR payment_method IS NULL OR payment_provider IS NULL OR promotion_code IS NULL"""

FACT_SALES_BY_DIMENSION_SQL = global_orders_with() + """
SELECT mobile_brand, country, promotion_code, count(*) AS orders,
       CAST(sum(CAST(round(CAST(trim(quantity) AS DECIMAL(38,10)), 0) AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS quantity,
       CAST(sum(round(total_price_usd, 0)) AS DECIMAL(38,0)) AS total_price
FROM global_orders
WHERE customer_name IS NOT NULL AND contact_number IS NOT NULL AND country IS NOT NULL
  AND mobile_brand IS NOT NULL AND mobile_model IS NOT NULL AND mobile_color IS NOT NULL
  AND mobile_ram IS NOT NULL AND mobile_memory IS NOT NULL
  AND payment_method IS NOT NULL AND payment_provider IS NOT NULL AND promotion_code IS NOT NULL
GROUP BY ALL"""
