"""Raw rows to the global order table.

Each accepted raw row is conformed to one 23-column layout in US dollars:
amounts converted per country, a missing promotion code filled with
``NA``, the model descriptor split into five parts, and the business key
``unique_order_id`` = country + order_id.  Deduplication then keeps one row
per business key by a total order over the other columns.

Conversion is described per country, so the corrected pipeline and the
earlier published computation differ only in configuration:

* corrected: INDIA at 90.31 rupees per dollar, USA as landed, FRANCE at
  0.86 euros per dollar;
* as written (the earlier computation, kept to explain figures published
  from it): the USA branch is built from the India rows at India's rate,
  and France's tax is divided by India's rate.
"""

from dataclasses import dataclass, field
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom import schemas
from salesloom.plans import job
from salesloom.functions import to_usd_sql
from salesloom.operators.dedup import keep_first_ascending
from salesloom.plans.raw import accepted_rows, feed_validation_result, landed_rows_by_feed, union_all
from salesloom.sources import Landing, Warehouse

INDIA_RUPEES_PER_USD = "90.31"
FRANCE_EUROS_PER_USD = "0.86"


@dataclass(frozen=True)
class CountrySpec:
    """How one country's orders are conformed: which raw feed they come
    from, and the local currency units per dollar (None: already dollars),
    with optional per-amount overrides."""

    country: str
    feed: str
    units_per_dollar: str | None
    rate_overrides: dict = field(default_factory=dict)

    def rate(self, amount: str):
        return self.rate_overrides.get(amount, self.units_per_dollar)


CORRECTED = (
    CountrySpec("INDIA", "INDIA", INDIA_RUPEES_PER_USD),
    CountrySpec("USA", "USA", None),
    CountrySpec("FRANCE", "FRANCE", FRANCE_EUROS_PER_USD),
)

AS_WRITTEN = (
    CountrySpec("INDIA", "INDIA", INDIA_RUPEES_PER_USD),
    CountrySpec("USA", "INDIA", INDIA_RUPEES_PER_USD),
    CountrySpec("FRANCE", "FRANCE", FRANCE_EUROS_PER_USD, {"tax": INDIA_RUPEES_PER_USD}),
)


def conform_country(src: DataFrame, spec: CountrySpec, keep=()) -> DataFrame:
    """Accepted raw rows of ``spec.feed`` in the conformed layout (no
    insert_dts), plus any ``keep`` lineage columns."""
    model = "split(mobile_model, '/', -1)"
    exprs = {
        "mobile_brand": f"get({model}, 0)",
        "mobile_model": f"get({model}, 1)",
        "mobile_color": f"get({model}, 2)",
        "mobile_ram": f"get({model}, 3)",
        "mobile_memory": f"get({model}, 4)",
        "price_per_unit_usd": to_usd_sql("price_per_unit", spec.rate("price_per_unit")),
        "promotion_code": "coalesce(promotion_code, 'NA')",
        "total_price_usd": to_usd_sql("total_price", spec.rate("total_price")),
        "order_amount_usd": to_usd_sql("order_amount", spec.rate("order_amount")),
        "tax": to_usd_sql("tax", spec.rate("tax")),
        "country": f"'{spec.country}'",
        "unique_order_id": f"concat('{spec.country}', order_id)",
    }
    # Unchanged columns pass through without an alias.
    return src.selectExpr(*[f"{exprs[c]} AS {c}" if c in exprs else c for c in schemas.CONFORMED_COLUMNS], *keep)


def conform(accepted_by_feed: dict, specs=CORRECTED, keep=()) -> DataFrame:
    """Conform accepted raw rows (by feed) of every country; repeats kept.
    Each country is projected straight from its own feed's rows."""
    return union_all(conform_country(accepted_by_feed[spec.feed], spec, keep) for spec in specs)


def accepted_by_feed(spark: SparkSession, landing_dir: str, specs=CORRECTED) -> dict:
    feeds = tuple(dict.fromkeys(spec.feed for spec in specs))
    landed = landed_rows_by_feed(spark, Landing(landing_dir), feeds)
    return {feed: accepted_rows(rows) for feed, rows in landed.items()}


def conformed_with_lineage(spark: SparkSession, landing_dir: str, specs=CORRECTED) -> DataFrame:
    """Conformed rows with each row's ``source_file`` and ``landed_at``."""
    return conform(accepted_by_feed(spark, landing_dir, specs), specs, keep=("source_file", "landed_at"))


def deduplicate(conformed: DataFrame, insert_dts=None) -> DataFrame:
    """One row per unique_order_id, the survivor being the first by the other
    columns in table order, ascending, NULLs last; stamped with the run
    time."""
    stamp = F.current_timestamp() if insert_dts is None else F.lit(insert_dts).cast("timestamp")
    survivors = keep_first_ascending(conformed, ["unique_order_id"], schemas.SURVIVOR_ORDER)
    return survivors.withColumn("insert_dts", stamp).select(*schemas.GLOBAL_COLUMNS)


def global_orders(spark: SparkSession, landing_dir: str, specs=CORRECTED, insert_dts=None) -> DataFrame:
    """The global order table, computed lazily from the landed feeds."""
    return deduplicate(conform(accepted_by_feed(spark, landing_dir, specs), specs), insert_dts)


def landed_state(spark: SparkSession, landing_dir: str) -> str:
    """A name for what has landed: it changes whenever a file of the feeds is
    added, removed or rewritten.  Spark lists the files without reading them."""
    tables = [Landing(landing_dir).path(t) for t in ("feed_india", "feed_usa", "feed_france")]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(tables)
    seen = files.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(path, length, modificationTime))")).first()
    return sha256(repr((landing_dir, CORRECTED, *seen)).encode()).hexdigest()[:16]


def stored_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The global order table for reports: read from the warehouse, and built
    only by the first report after something has landed."""
    warehouse = Warehouse.of(spark)
    table = f"global_sales_order_{landed_state(spark, landing_dir)}"
    if warehouse.current("transformed", table) == warehouse.path("transformed", table):  # no finished version
        return warehouse.overwrite(global_orders(spark, landing_dir), "transformed", table)
    return warehouse.read("transformed", table)


@job
def conformed_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every accepted raw row in the global layout in US dollars, before
    deduplication, so conversions can be checked row by row."""
    return conform(accepted_by_feed(spark, landing_dir)).select(*schemas.CONFORMED_COLUMNS)


def build_global_orders(spark: SparkSession, landing_dir: str, warehouse: Warehouse = None,
                        specs=CORRECTED, table: str = "global_sales_order",
                        quarantine: str = "rejected_sales_order", insert_dts=None) -> DataFrame:
    """Validate, conform and deduplicate the landed rows of the feeds the
    specs use; write the rejected rows to quarantine and the global order
    table; return the table as written."""
    wh = warehouse or Warehouse.of(spark)
    feeds = tuple(dict.fromkeys(spec.feed for spec in specs))
    landed = landed_rows_by_feed(spark, Landing(landing_dir), feeds)
    accepted = {feed: accepted_rows(rows) for feed, rows in landed.items()}
    _, orders = wh.overwrite_all([
        (feed_validation_result(union_all(landed.values())), "quarantine", quarantine),
        (deduplicate(conform(accepted, specs), insert_dts), "transformed", table),
    ])
    return orders


@job
def global_orders_build(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Conform the three feeds to one 23-column layout in US dollars, clean
    and deduplicate them, and write the global order table."""
    return build_global_orders(spark, landing_dir)


@job
def global_orders_as_written(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The global order table as the earlier published computation made it, with the
    USA branch built from India's rows and France's tax divided by India's
    rate, for comparison with earlier published outputs."""
    return build_global_orders(spark, landing_dir, specs=AS_WRITTEN,
                               table="global_sales_order_as_written",
                               quarantine="rejected_sales_order_as_written")


# ---------------------------------------------------------------- DuckDB SQL stating each result

def _usd_sql(col: str, units_per_dollar: str | None) -> str:
    """DuckDB expression converting an amount text to exact decimal(38,6)
    dollars (DuckDB divides decimals as doubles, so the quotient is
    formed in integer arithmetic)."""
    if units_per_dollar is None:
        return f"CAST(trim({col}) AS DECIMAL(38,6))"
    cents = int(round(float(units_per_dollar) * 100))
    n = f"CAST(round(CAST(trim({col}) AS DECIMAL(38,10)), 0) AS HUGEINT)"
    q = f"sign({n}) * ((2 * abs({n}) * 100000000 + {cents}) // (2 * {cents}))"
    return f"(CAST({q} AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(38,6)))"


def conformed_cte(specs=CORRECTED, lineage: bool = True) -> str:
    parts = []
    for spec in specs:
        extra = ", source_file, landed_at" if lineage else ""
        parts.append(f"""
  SELECT order_id, customer_name,
         string_split(mobile_model, '/')[1] AS mobile_brand,
         string_split(mobile_model, '/')[2] AS mobile_model,
         string_split(mobile_model, '/')[3] AS mobile_color,
         string_split(mobile_model, '/')[4] AS mobile_ram,
         string_split(mobile_model, '/')[5] AS mobile_memory,
         quantity,
         {_usd_sql('price_per_unit', spec.rate('price_per_unit'))} AS price_per_unit_usd,
         coalesce(promotion_code, 'NA') AS promotion_code,
         {_usd_sql('total_price', spec.rate('total_price'))} AS total_price_usd,
         {_usd_sql('order_amount', spec.rate('order_amount'))} AS order_amount_usd,
         {_usd_sql('tax', spec.rate('tax'))} AS tax,
         order_date, payment_status, shipping_status, payment_method, payment_provider,
         contact_number, '{spec.country}' AS country, delivery_address,
         '{spec.country}' || order_id AS unique_order_id{extra}
  FROM accepted WHERE feed = '{spec.feed}'""")
    return "\nconformed AS (" + "\n  UNION ALL".join(parts) + "\n)"


SURVIVOR_ORDER_SQL = ", ".join(f"{c} ASC NULLS LAST" for c in schemas.SURVIVOR_ORDER)

GLOBAL_ORDERS_CTE = f"""
global_orders AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT {", ".join(schemas.CONFORMED_COLUMNS)},
           row_number() OVER (PARTITION BY unique_order_id ORDER BY {SURVIVOR_ORDER_SQL}) AS rn
    FROM conformed)
  WHERE rn = 1
)"""


def global_orders_with(*ctes: str, specs=CORRECTED) -> str:
    """``WITH`` clause defining landed, validated, accepted, conformed and
    global_orders (without insert_dts), followed by ``ctes``."""
    from salesloom.plans.raw import LANDED_ROWS_CTE, VALIDATED_CTE

    chain = [LANDED_ROWS_CTE, VALIDATED_CTE, conformed_cte(specs), GLOBAL_ORDERS_CTE, *ctes]
    return "WITH " + ",".join(chain) + "\n"


CONFORMED_ROWS_SQL = global_orders_with() + f"SELECT {', '.join(schemas.CONFORMED_COLUMNS)} FROM conformed"
GLOBAL_ORDERS_SQL = global_orders_with() + "SELECT * FROM global_orders"
GLOBAL_ORDERS_AS_WRITTEN_SQL = global_orders_with(specs=AS_WRITTEN) + "SELECT * FROM global_orders"
