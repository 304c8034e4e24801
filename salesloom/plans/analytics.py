"""Reports over the global orders.

Every report is a declarative aggregation or window over the global
orders, which Spark computes with partial aggregation before one shuffle
on the grouping keys.  Windows are partitioned by a key that spreads the
data (country and day, customer, quarter), never by a constant, and
ranking reports keep only the top rows of each partition.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesloom import schemas
from salesloom.plans import job
from salesloom.functions import normalized_name, order_day, quantity_number, quarter_label, status_is
from salesloom.plans.conform import global_orders_with, stored_orders
from salesloom.plans.marts import ORDER_DAY_SQL



def _day() -> F.Column:
    return order_day("order_date")


def _orders(spark, landing_dir) -> DataFrame:
    return stored_orders(spark, landing_dir)


def _sum_or_zero(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0).cast(schemas.USD)).cast(schemas.USD)


def monthly_by_country(orders: DataFrame) -> DataFrame:
    return (orders.select("country", F.trunc(_day(), "month").alias("month"),
                          quantity_number("quantity").alias("units"), "total_price_usd")
            .groupBy("country", "month")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"),
                 F.sum("total_price_usd").alias("sales_amount")))


@job
def monthly_sales_by_country(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Orders, units and sales in US dollars per country and calendar month."""
    return monthly_by_country(_orders(spark, landing_dir))


def top_models(orders: DataFrame, n: int = 5) -> DataFrame:
    grouped = (orders.where(_day().isNotNull() & F.col("mobile_brand").isNotNull())
               .select(F.year(_day()).alias("year"), quarter_label(_day()).alias("quarter"),
                       "mobile_brand", "mobile_model", "total_price_usd")
               .groupBy("year", "quarter", "mobile_brand", "mobile_model")
               .agg(F.sum("total_price_usd").alias("sales")))
    w = Window.partitionBy("year", "quarter").orderBy(
        F.col("sales").desc_nulls_last(), F.col("mobile_brand").asc_nulls_last(),
        F.col("mobile_model").asc_nulls_last())
    return (grouped.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("year", "quarter", "rank", "mobile_brand", "mobile_model", "sales"))


@job
def top_models_by_quarter(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Top five brand and model pairs by sales in each calendar quarter."""
    return top_models(_orders(spark, landing_dir))


def customer_stats(orders: DataFrame) -> DataFrame:
    return (orders.select(*schemas.CUSTOMER_ATTRS, quantity_number("quantity").alias("units"),
                          "total_price_usd", _day().alias("day"))
            .groupBy(*schemas.CUSTOMER_ATTRS)
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"),
                 F.sum("total_price_usd").alias("total_spend"),
                 F.min("day").alias("first_order_date"), F.max("day").alias("last_order_date")))


@job
def customer_value(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per customer (name, contact number, country): orders, units, spend,
    and first and last order dates."""
    return customer_stats(_orders(spark, landing_dir))


def order_frequency(orders: DataFrame) -> DataFrame:
    per_customer = orders.groupBy(*schemas.CUSTOMER_ATTRS).agg(F.count(F.lit(1)).alias("orders_per_customer"))
    return per_customer.groupBy("country", "orders_per_customer").agg(F.count(F.lit(1)).alias("customers"))


@job
def customer_order_frequency(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How many customers of each country placed one, two, three... orders."""
    return order_frequency(_orders(spark, landing_dir))


def promotions(orders: DataFrame) -> DataFrame:
    return (orders.groupBy("promotion_code")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum(quantity_number("quantity")).alias("units"),
                 F.sum("total_price_usd").alias("gross_sales"),
                 F.sum("order_amount_usd").alias("net_sales"),
                 F.count(F.when(status_is(F.col("shipping_status"), "returned"), 1)).alias("returned")))


@job
def promotion_effectiveness(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per promotion code: orders, units, gross and net sales, and returns."""
    return promotions(_orders(spark, landing_dir))


def share_within(grouped: DataFrame, part: str, whole_keys: list[str], out: str = "share") -> DataFrame:
    """Add ``part`` divided by its total over ``whole_keys`` as a double.

    The totals are a second, much smaller aggregation joined back on the
    whole's keys, so no window has to hold a whole country in one task."""
    totals = grouped.groupBy(*whole_keys).agg(F.sum(part).alias("_total"))
    return (grouped.join(totals, whole_keys)
            .withColumn(out, F.when(F.col("_total") != 0, F.col(part).cast("double") / F.col("_total").cast("double")))
            .drop("_total"))


def payment_mix(orders: DataFrame) -> DataFrame:
    grouped = orders.groupBy("country", "payment_method").agg(F.count(F.lit(1)).alias("orders"))
    return share_within(grouped, "orders", ["country"]).select("country", "payment_method", "orders", "share")


@job
def payment_mix_by_country(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Share of orders by payment method within each country."""
    return payment_mix(_orders(spark, landing_dir))


def shipping_status(orders: DataFrame) -> DataFrame:
    return orders.groupBy("country", "shipping_status").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_price_usd").alias("sales_amount"))


@job
def shipping_status_by_country(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Orders and sales per shipping status as written, within each country."""
    return shipping_status(_orders(spark, landing_dir))


def return_rate(orders: DataFrame) -> DataFrame:
    return (orders.where(F.col("mobile_brand").isNotNull()).groupBy("mobile_brand")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(F.when(status_is(F.col("shipping_status"), "returned"), 1)).alias("returned"))
            .withColumn("return_rate", F.col("returned").cast("double") / F.col("orders")))


@job
def return_rate_by_brand(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Share of each brand's orders whose shipping status is Returned."""
    return return_rate(_orders(spark, landing_dir))


def daily_running_total(orders: DataFrame) -> DataFrame:
    daily = (orders.where(_day().isNotNull()).select("country", _day().alias("order_day"), "total_price_usd")
             .groupBy("country", "order_day").agg(_sum_or_zero("total_price_usd").alias("daily_sales")))
    w = Window.partitionBy("country").orderBy("order_day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running_total", F.sum("daily_sales").over(w).cast(schemas.USD))


@job
def daily_sales_running_total(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Daily sales per country with the running total to date.

    The window runs over one row per (country, day), already aggregated,
    so a country's partition holds at most one row per calendar day."""
    return daily_running_total(_orders(spark, landing_dir))


def brand_share(orders: DataFrame) -> DataFrame:
    grouped = (orders.where(F.col("mobile_brand").isNotNull() & F.col("total_price_usd").isNotNull())
               .groupBy("country", "mobile_brand").agg(F.sum("total_price_usd").alias("sales")))
    return share_within(grouped, "sales", ["country"]).select("country", "mobile_brand", "sales", "share")


@job
def brand_share_by_country(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each brand's share of sales within each country."""
    return brand_share(_orders(spark, landing_dir))


def rollup(orders: DataFrame) -> DataFrame:
    cube = orders.cube("country", "mobile_brand").agg(
        F.grouping("country").alias("gc"), F.grouping("mobile_brand").alias("gb"),
        F.count(F.lit(1)).alias("orders"), F.sum("total_price_usd").alias("sales_amount"))
    return cube.select("country", "mobile_brand", (F.col("gc") == 1).alias("all_countries"),
                       (F.col("gb") == 1).alias("all_brands"), "orders", "sales_amount")


@job
def sales_rollup(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Sales cube over country and brand: per pair, per country, per brand
    and overall, in one grouping-sets aggregation."""
    return rollup(_orders(spark, landing_dir))


def quarterly_growth(orders: DataFrame) -> DataFrame:
    q = (orders.where(_day().isNotNull())
         .select("country", F.year(_day()).alias("year"), F.quarter(_day()).alias("q"), "total_price_usd")
         .groupBy("country", "year", "q").agg(_sum_or_zero("total_price_usd").alias("sales"))
         .withColumn("idx", F.col("year") * 4 + F.col("q") - 1))
    prev = q.select("country", (F.col("idx") + 1).alias("idx"), F.col("sales").alias("previous_sales"))
    joined = q.join(prev, ["country", "idx"], "left")
    return joined.select(
        "country", "year", F.concat(F.lit("Q"), F.col("q").cast("string")).alias("quarter"), "sales",
        "previous_sales",
        F.when(F.col("previous_sales").isNotNull() & (F.col("previous_sales") != 0),
               F.col("sales").cast("double") / F.col("previous_sales").cast("double") - 1).alias("growth"))


@job
def quarter_over_quarter_growth(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Sales per country and quarter, with the previous calendar quarter's
    sales and the growth between them."""
    return quarterly_growth(_orders(spark, landing_dir))


def price_by_model(orders: DataFrame) -> DataFrame:
    return (orders.where(F.col("mobile_brand").isNotNull() & F.col("price_per_unit_usd").isNotNull()
                         & _day().isNotNull())
            .select("mobile_brand", "mobile_model", F.year(_day()).alias("year"), quarter_label(_day()).alias("quarter"),
                    "price_per_unit_usd")
            .groupBy("mobile_brand", "mobile_model", "year", "quarter")
            .agg(F.count(F.lit(1)).alias("orders"), F.min("price_per_unit_usd").alias("min_price"),
                 F.max("price_per_unit_usd").alias("max_price"),
                 F.avg(F.col("price_per_unit_usd").cast("double")).alias("avg_price")))


@job
def price_by_model_quarter(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Unit price range and average per brand and model in each quarter."""
    return price_by_model(_orders(spark, landing_dir))


def name_variants(orders: DataFrame) -> DataFrame:
    grouped = (orders.where(F.col("customer_name").isNotNull())
               .withColumn("normalized_name", normalized_name(F.col("customer_name")))
               .groupBy("normalized_name", "contact_number", "country")
               .agg(F.array_sort(F.collect_set("customer_name")).alias("variants"),
                    F.count(F.lit(1)).alias("orders")))
    return (grouped.withColumn("variant_count", F.size("variants")).where(F.col("variant_count") >= 2)
            .select("normalized_name", "contact_number", "country", "variants", "variant_count", "orders"))


@job
def customer_name_variants(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customers recorded under several spellings of the same name.

    The set of spellings per group is small (distinct spellings of one
    name), so collecting it per group is bounded."""
    return name_variants(_orders(spark, landing_dir))


def top_customers(orders: DataFrame, n: int = 10) -> DataFrame:
    stats = customer_stats(orders).where(F.col("total_spend").isNotNull())
    w = Window.partitionBy("country").orderBy(
        F.col("total_spend").desc(), F.col("customer_name").asc_nulls_last(),
        F.col("contact_number").asc_nulls_last())
    return (stats.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("country", "rank", "customer_name", "contact_number", "orders", "total_spend"))


@job
def top_customers_by_country(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The ten customers with the highest spend in each country.

    Spark plans the rank filter as a window group limit, keeping at most
    ten rows per country in each task before the shuffle."""
    return top_customers(_orders(spark, landing_dir))


def cohorts(orders: DataFrame) -> DataFrame:
    dated = (orders.where(_day().isNotNull())
             .select(*schemas.CUSTOMER_ATTRS, (F.year(_day()) * 4 + F.quarter(_day()) - 1).alias("qidx")))
    first = dated.groupBy(*schemas.CUSTOMER_ATTRS).agg(F.min("qidx").alias("cohort"))
    active = dated.select(*schemas.CUSTOMER_ATTRS, "qidx").distinct()
    nullsafe = [first[c].eqNullSafe(active[c]) for c in schemas.CUSTOMER_ATTRS]
    per = (active.join(first, nullsafe)
           .select(active["country"], first["cohort"], (active["qidx"] - first["cohort"]).alias("quarters_since")))
    activity = per.groupBy("country", "cohort", "quarters_since").agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = first.groupBy("country", "cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    out = activity.join(sizes, [activity["country"].eqNullSafe(sizes["country"]),
                                activity["cohort"] == sizes["cohort"]])
    return out.select(
        activity["country"], F.floor(activity["cohort"] / 4).cast("int").alias("cohort_year"),
        F.concat(F.lit("Q"), (activity["cohort"] % 4 + 1).cast("string")).alias("cohort_quarter"),
        F.col("quarters_since").cast("int").alias("quarters_since"), "active_customers", "cohort_size")


@job
def customer_cohorts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Quarterly retention by first-order cohort."""
    return cohorts(_orders(spark, landing_dir))


def cohort_value(orders: DataFrame) -> DataFrame:
    dated = orders.where(_day().isNotNull()).select(
        *schemas.CUSTOMER_ATTRS, (F.year(_day()) * 4 + F.quarter(_day()) - 1).alias("qidx"), "total_price_usd")
    # A customer's first quarter comes from one array of (quarter, spend), so
    # the orders are grouped on the customer once.
    quarters = dated.groupBy(*schemas.CUSTOMER_ATTRS, "qidx").agg(
        F.coalesce(F.sum("total_price_usd"), F.lit(0)).cast(schemas.USD).alias("spend"))
    customers = quarters.groupBy(*schemas.CUSTOMER_ATTRS).agg(
        F.min("qidx").alias("cohort"), F.collect_list(F.struct("qidx", "spend")).alias("quarters"))
    spend = (customers.select("country", "cohort", F.inline("quarters"))
             .groupBy("country", "cohort", (F.col("qidx") - F.col("cohort")).alias("quarters_since"))
             .agg(F.sum("spend").alias("spend"), F.count(F.when(F.col("qidx") == F.col("cohort"), 1)).alias("starters")))
    # From here on there is one row per country, cohort and quarter.
    sizes = spend.groupBy("country", "cohort").agg(F.sum("starters").alias("cohort_size"))
    newest = spend.groupBy("country").agg(F.max(F.col("cohort") + F.col("quarters_since")).alias("newest"))
    ages = sizes.join(newest.withColumnRenamed("country", "_country"), F.col("country").eqNullSafe(F.col("_country"))).select(
        "country", "cohort", "cohort_size", F.explode(F.sequence(F.lit(0), F.col("newest") - F.col("cohort"))).alias("age"))
    known = spend.select(F.col("country").alias("_country"), F.col("cohort").alias("_cohort"), "quarters_since", "spend")
    joined = ages.join(known, F.col("country").eqNullSafe(F.col("_country")) & (F.col("cohort") == F.col("_cohort"))
                       & (F.col("age") == F.col("quarters_since")), "left")
    total = F.sum(F.coalesce("spend", F.lit(0))).over(Window.partitionBy("country", "cohort").orderBy("age"))
    return joined.withColumn("total", total.cast(schemas.USD)).select(
        "country", F.floor(F.col("cohort") / 4).cast("int").alias("cohort_year"),
        F.concat(F.lit("Q"), (F.col("cohort") % 4 + 1).cast("string")).alias("cohort_quarter"),
        F.col("age").cast("int").alias("quarters_since"), "cohort_size", F.col("total").alias("cumulative_spend"),
        (F.col("total").cast("double") / F.col("cohort_size")).alias("value_per_customer"))


@job
def customer_lifetime_value_by_cohort(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Spend per customer accumulated by quarters since the first order, for
    every first-order cohort at every age it has reached."""
    return cohort_value(_orders(spark, landing_dir))


def delivered_revenue(orders: DataFrame) -> DataFrame:
    return (orders.where(F.col("shipping_status") == "Delivered")
            .select("country", F.year(_day()).alias("year"), quarter_label(_day()).alias("quarter"),
                    quantity_number("quantity").alias("units"), "total_price_usd", "order_amount_usd")
            .groupBy("country", "year", "quarter")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"),
                 F.sum("total_price_usd").alias("gross_sales"), F.sum("order_amount_usd").alias("net_sales")))


@job
def delivered_revenue_by_country_quarter(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Gross and net sales and units of delivered orders per country and quarter."""
    return delivered_revenue(_orders(spark, landing_dir))


def tax_rates(orders: DataFrame) -> DataFrame:
    rated = (orders.where(F.col("tax").isNotNull() & (F.col("order_amount_usd") > 0))
             .select("country", (F.col("tax").cast("double") / F.col("order_amount_usd").cast("double")).alias("rate")))
    return rated.groupBy("country").agg(F.count(F.lit(1)).alias("orders"), F.min("rate").alias("min_rate"),
                                        F.max("rate").alias("max_rate"), F.avg("rate").alias("avg_rate"))


@job
def tax_rate_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Effective tax rate (tax over order amount) per country, with its range."""
    return tax_rates(_orders(spark, landing_dir))


def payment_failures(orders: DataFrame) -> DataFrame:
    return (orders.groupBy("country", "payment_provider")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(F.when(status_is(F.col("payment_status"), "failed"), 1)).alias("failed"))
            .withColumn("failure_rate", F.col("failed").cast("double") / F.col("orders")))


@job
def payment_failure_rate(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Share of orders whose payment failed, per country and provider."""
    return payment_failures(_orders(spark, landing_dir))


def shared_order_ids(orders: DataFrame) -> DataFrame:
    grouped = orders.groupBy("order_id").agg(F.array_sort(F.collect_set("country")).alias("countries"))
    return (grouped.withColumn("country_count", F.size("countries")).where(F.col("country_count") >= 2))


@job
def cross_country_order_ids(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Order ids used by more than one country (at most three countries per id)."""
    return shared_order_ids(_orders(spark, landing_dir))


# ---------------------------------------------------------------- DuckDB SQL stating each result
# DuckDB statements stating what the reports above return, over the landed
# tables; built on the global-order chain of conform.global_orders_with.


_DATED = f"dated AS (SELECT *, {ORDER_DAY_SQL} AS d FROM global_orders)"
_UNITS = "TRY_CAST(trim(quantity) AS DOUBLE)"
_RETURNED = "lower(trim(shipping_status)) = 'returned'"


def _with_dated(body: str) -> str:
    return global_orders_with(_DATED) + body


MONTHLY_SALES_BY_COUNTRY_SQL = _with_dated(f"""
SELECT country, CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS orders,
       sum({_UNITS}) AS units, sum(total_price_usd) AS sales_amount
FROM dated GROUP BY ALL""")

TOP_MODELS_BY_QUARTER_SQL = _with_dated("""
SELECT year, quarter, CAST(rank AS INTEGER) AS rank, mobile_brand, mobile_model, sales FROM (
  SELECT *, row_number() OVER (PARTITION BY year, quarter ORDER BY sales DESC NULLS LAST,
                                mobile_brand ASC NULLS LAST, mobile_model ASC NULLS LAST) AS rank
  FROM (SELECT CAST(year(d) AS INTEGER) AS year, 'Q' || quarter(d) AS quarter, mobile_brand, mobile_model,
               sum(total_price_usd) AS sales
        FROM dated WHERE d IS NOT NULL AND mobile_brand IS NOT NULL GROUP BY ALL))
WHERE rank <= 5""")

CUSTOMER_VALUE_SQL = _with_dated(f"""
SELECT customer_name, contact_number, country, count(*) AS orders, sum({_UNITS}) AS units,
       sum(total_price_usd) AS total_spend, min(d) AS first_order_date, max(d) AS last_order_date
FROM dated GROUP BY ALL""")

CUSTOMER_ORDER_FREQUENCY_SQL = global_orders_with() + """
SELECT country, orders_per_customer, count(*) AS customers
FROM (SELECT country, count(*) AS orders_per_customer FROM global_orders
      GROUP BY customer_name, contact_number, country)
GROUP BY ALL"""

PROMOTION_EFFECTIVENESS_SQL = global_orders_with() + f"""
SELECT promotion_code, count(*) AS orders, sum({_UNITS}) AS units, sum(total_price_usd) AS gross_sales,
       sum(order_amount_usd) AS net_sales, count(*) FILTER (WHERE {_RETURNED}) AS returned
FROM global_orders GROUP BY ALL"""

PAYMENT_MIX_BY_COUNTRY_SQL = global_orders_with() + """
SELECT country, payment_method, count(*) AS orders,
       count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM global_orders GROUP BY country, payment_method"""

SHIPPING_STATUS_BY_COUNTRY_SQL = global_orders_with() + """
SELECT country, shipping_status, count(*) AS orders, sum(total_price_usd) AS sales_amount
FROM global_orders GROUP BY ALL"""

RETURN_RATE_BY_BRAND_SQL = global_orders_with() + f"""
SELECT mobile_brand, count(*) AS orders, count(*) FILTER (WHERE {_RETURNED}) AS returned,
       count(*) FILTER (WHERE {_RETURNED}) / count(*) AS return_rate
FROM global_orders WHERE mobile_brand IS NOT NULL GROUP BY ALL"""

DAILY_SALES_RUNNING_TOTAL_SQL = _with_dated("""
SELECT country, order_day, daily_sales,
       CAST(sum(daily_sales) OVER (PARTITION BY country ORDER BY order_day) AS DECIMAL(38,6)) AS running_total
FROM (SELECT country, d AS order_day, coalesce(sum(total_price_usd), 0) AS daily_sales
      FROM dated WHERE d IS NOT NULL GROUP BY ALL)""")

BRAND_SHARE_BY_COUNTRY_SQL = global_orders_with() + """
SELECT country, mobile_brand, sales,
       CASE WHEN sum(sales) OVER (PARTITION BY country) != 0
            THEN CAST(sales AS DOUBLE) / CAST(sum(sales) OVER (PARTITION BY country) AS DOUBLE) END AS share
FROM (SELECT country, mobile_brand, sum(total_price_usd) AS sales FROM global_orders
      WHERE mobile_brand IS NOT NULL AND total_price_usd IS NOT NULL GROUP BY ALL)"""

SALES_ROLLUP_SQL = global_orders_with() + """
SELECT country, mobile_brand, GROUPING(country) = 1 AS all_countries, GROUPING(mobile_brand) = 1 AS all_brands,
       count(*) AS orders, sum(total_price_usd) AS sales_amount
FROM global_orders GROUP BY CUBE (country, mobile_brand)"""

QUARTER_OVER_QUARTER_GROWTH_SQL = _with_dated("""
, q AS (SELECT country, year(d) * 4 + quarter(d) - 1 AS idx, coalesce(sum(total_price_usd), 0) AS sales
        FROM dated WHERE d IS NOT NULL GROUP BY ALL)
SELECT a.country, CAST(a.idx // 4 AS INTEGER) AS year, 'Q' || (a.idx % 4 + 1) AS quarter, a.sales,
       b.sales AS previous_sales,
       CASE WHEN b.sales IS NOT NULL AND b.sales != 0
            THEN CAST(a.sales AS DOUBLE) / CAST(b.sales AS DOUBLE) - 1 END AS growth
FROM q a LEFT JOIN q b ON a.country = b.country AND b.idx = a.idx - 1""")

PRICE_BY_MODEL_QUARTER_SQL = _with_dated("""
SELECT mobile_brand, mobile_model, CAST(year(d) AS INTEGER) AS year, 'Q' || quarter(d) AS quarter,
       count(*) AS orders, min(price_per_unit_usd) AS min_price, max(price_per_unit_usd) AS max_price,
       avg(CAST(price_per_unit_usd AS DOUBLE)) AS avg_price
FROM dated WHERE mobile_brand IS NOT NULL AND price_per_unit_usd IS NOT NULL AND d IS NOT NULL
GROUP BY ALL""")

TOP_CUSTOMERS_BY_COUNTRY_SQL = _with_dated(f"""
SELECT country, CAST(rank AS INTEGER) AS rank, customer_name, contact_number, orders, total_spend FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY total_spend DESC,
                                customer_name ASC NULLS LAST, contact_number ASC NULLS LAST) AS rank
  FROM (SELECT customer_name, contact_number, country, count(*) AS orders, sum(total_price_usd) AS total_spend
        FROM dated GROUP BY ALL) WHERE total_spend IS NOT NULL)
WHERE rank <= 10""")

CUSTOMER_COHORTS_SQL = _with_dated("""
, q AS (SELECT customer_name, contact_number, country, year(d) * 4 + quarter(d) - 1 AS qidx
        FROM dated WHERE d IS NOT NULL),
first AS (SELECT customer_name, contact_number, country, min(qidx) AS cohort FROM q GROUP BY ALL),
active AS (SELECT DISTINCT customer_name, contact_number, country, qidx FROM q),
sizes AS (SELECT country, cohort, count(*) AS cohort_size FROM first GROUP BY ALL)
SELECT f.country, CAST(f.cohort // 4 AS INTEGER) AS cohort_year, 'Q' || (f.cohort % 4 + 1) AS cohort_quarter,
       CAST(a.qidx - f.cohort AS INTEGER) AS quarters_since, count(*) AS active_customers,
       any_value(s.cohort_size) AS cohort_size
FROM active a
JOIN first f ON a.customer_name IS NOT DISTINCT FROM f.customer_name
            AND a.contact_number IS NOT DISTINCT FROM f.contact_number AND a.country IS NOT DISTINCT FROM f.country
JOIN sizes s ON s.country IS NOT DISTINCT FROM f.country AND s.cohort = f.cohort
GROUP BY f.country, f.cohort, a.qidx - f.cohort""")

CUSTOMER_LIFETIME_VALUE_BY_COHORT_SQL = _with_dated("""
, q AS (SELECT customer_name, contact_number, country, year(d) * 4 + quarter(d) - 1 AS qidx, total_price_usd AS spend
        FROM dated WHERE d IS NOT NULL),
placed AS (SELECT *, min(qidx) OVER (PARTITION BY customer_name, contact_number, country) AS cohort FROM q),
sizes AS (SELECT country, cohort, count(*) AS cohort_size
          FROM (SELECT DISTINCT customer_name, contact_number, country, cohort FROM placed) GROUP BY ALL),
newest AS (SELECT country, max(qidx) AS newest FROM q GROUP BY ALL),
ages AS (SELECT s.*, unnest(range(0, newest - cohort + 1)) AS age
         FROM sizes s JOIN newest n ON s.country IS NOT DISTINCT FROM n.country)
SELECT a.country, CAST(a.cohort // 4 AS INTEGER) AS cohort_year, 'Q' || (a.cohort % 4 + 1) AS cohort_quarter,
       CAST(a.age AS INTEGER) AS quarters_since, any_value(a.cohort_size) AS cohort_size,
       CAST(coalesce(sum(p.spend), 0) AS DECIMAL(38,6)) AS cumulative_spend,
       CAST(coalesce(sum(p.spend), 0) AS DOUBLE) / any_value(a.cohort_size) AS value_per_customer
FROM ages a LEFT JOIN placed p
  ON p.country IS NOT DISTINCT FROM a.country AND p.cohort = a.cohort AND p.qidx - p.cohort <= a.age
GROUP BY a.country, a.cohort, a.age""")

DELIVERED_REVENUE_BY_COUNTRY_QUARTER_SQL = _with_dated(f"""
SELECT country, CAST(year(d) AS INTEGER) AS year, 'Q' || quarter(d) AS quarter, count(*) AS orders,
       sum({_UNITS}) AS units, sum(total_price_usd) AS gross_sales, sum(order_amount_usd) AS net_sales
FROM dated WHERE shipping_status = 'Delivered' GROUP BY ALL""")

TAX_RATE_CHECK_SQL = global_orders_with() + """
SELECT country, count(*) AS orders, min(rate) AS min_rate, max(rate) AS max_rate, avg(rate) AS avg_rate
FROM (SELECT country, CAST(tax AS DOUBLE) / CAST(order_amount_usd AS DOUBLE) AS rate FROM global_orders
      WHERE tax IS NOT NULL AND order_amount_usd > 0)
GROUP BY ALL"""

PAYMENT_FAILURE_RATE_SQL = global_orders_with() + """
SELECT country, payment_provider, count(*) AS orders,
       count(*) FILTER (WHERE lower(trim(payment_status)) = 'failed') AS failed,
       count(*) FILTER (WHERE lower(trim(payment_status)) = 'failed') / count(*) AS failure_rate
FROM global_orders GROUP BY ALL"""

CROSS_COUNTRY_ORDER_IDS_SQL = global_orders_with() + """
SELECT order_id, countries, CAST(len(countries) AS INTEGER) AS country_count
FROM (SELECT order_id, list_sort(list_distinct(list(country))) AS countries FROM global_orders GROUP BY ALL)
WHERE len(countries) >= 2"""

CUSTOMER_NAME_VARIANTS_SQL = global_orders_with() + r"""
SELECT normalized_name, contact_number, country, variants, CAST(len(variants) AS INTEGER) AS variant_count, orders
FROM (SELECT lower(regexp_replace(regexp_replace(customer_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))
               AS normalized_name, contact_number, country,
             list_sort(list_distinct(list(customer_name))) AS variants, count(*) AS orders
      FROM global_orders WHERE customer_name IS NOT NULL GROUP BY ALL)
WHERE len(variants) >= 2"""
