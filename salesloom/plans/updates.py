"""Published orders and marts, kept up to date from newly landed files.

The surviving copy of an order is the first of all its copies, so it is also
the first of the published row and the new copies: nothing older has to be
read again.  The global order table is partitioned by the month in which an
order's first copy landed.  Most copies follow within a few months, so a
load looks for its orders by key alone and then rewrites few partitions.

Each load hands on its changes: the rows that joined the table and those
that left it.  The marts add up the former and subtract the latter.  What a
mart sums is kept with the number of values behind it, so that a sum whose
last value leaves becomes NULL again and an empty row disappears.

Files are logged as done after the table has changed.  A load that stops
before that can be repeated: copies merged twice change nothing.
"""

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom import schemas
from salesloom.functions import order_day, quantity_number, quarter_label
from salesloom.operators.dedup import ascending_row
from salesloom.plans.conform import CORRECTED, conform
from salesloom.plans.marts import MART_TABLES
from salesloom.plans.raw import accepted_rows, feed_validation_result, landed_rows_by_feed, union_all
from salesloom.sources import Landing, Warehouse

ORDERS = ("transformed", "global_sales_order")
CHANGES = ("transformed", "global_sales_order_changes")
LOG = ("transformed", "global_sales_order_files")
REJECTED = ("quarantine", "rejected_sales_order")
LOG_SCHEMA = "source_file string, status string, logged_at timestamp"
MONTH = "arrival_month"


# ---------------------------------------------------------------- global orders

def _first_copies(conformed: DataFrame, stamp: datetime) -> DataFrame:
    """One row per order of the conformed rows (with ``landed_at``), and the
    month in which its first copy landed."""
    first = conformed.groupBy("unique_order_id").agg(
        F.expr(f"min({ascending_row(schemas.SURVIVOR_ORDER)})").alias("first"), F.min("landed_at").alias("landed_at"))
    rows = first.select("unique_order_id", *[F.col(f"first.{c}").alias(c) for c in schemas.SURVIVOR_ORDER],
                        F.lit(stamp).cast("timestamp").alias("insert_dts"), F.date_format("landed_at", "yyyy-MM").alias(MONTH))
    return rows.select(*schemas.GLOBAL_COLUMNS, MONTH)


def _write_table(warehouse: Warehouse, orders: DataFrame, name: str, layer: str = "transformed") -> None:
    warehouse.overwrite(orders.hint("rebalance", MONTH), layer, name, [MONTH])


def _log(warehouse: Warehouse, files: DataFrame, status: str) -> None:
    warehouse.append(files.select("source_file", F.lit(status).alias("status"), F.current_timestamp().alias("logged_at")), *LOG)


def publish_orders(landing: Landing, warehouse: Warehouse, files: DataFrame) -> None:
    """Build the global order table anew from the given landed files only
    (column ``source_file``), and start its log of files."""
    landed = {feed: rows.join(files.select("source_file").distinct(), "source_file", "left_semi")
              for feed, rows in landed_rows_by_feed(warehouse.spark, landing).items()}
    conformed = conform({feed: accepted_rows(rows) for feed, rows in landed.items()}, CORRECTED, keep=("landed_at",))
    _write_table(warehouse, _first_copies(conformed, datetime.now(timezone.utc)), ORDERS[1])
    warehouse.overwrite(feed_validation_result(union_all(landed.values())), *REJECTED)
    warehouse.overwrite(warehouse.spark.createDataFrame([], LOG_SCHEMA), *LOG)
    _log(warehouse, files.select("source_file").distinct(), "done")


def merge_copies(warehouse: Warehouse, conformed: DataFrame) -> DataFrame:
    """Merge conformed rows (with ``landed_at``) into the global order table
    and return what changed: its columns, ``arrival_month`` and ``change``,
    which is ``added`` or ``removed``.  Rows that stay are left as they are."""
    arriving = warehouse.overwrite(_first_copies(conformed, datetime.now(timezone.utc)), "transformed", "arriving_orders")
    orders = warehouse.read(*ORDERS)
    # A look at the keys alone tells which partitions hold any of them.
    months = (orders.select("unique_order_id", MONTH).join(arriving.select("unique_order_id"), "unique_order_id", "left_semi")
              .select(MONTH).distinct().collect())
    rank, columns = F.expr(ascending_row(schemas.SURVIVOR_ORDER)), [*schemas.GLOBAL_COLUMNS, MONTH]
    held = orders.where(F.col(MONTH).isin([r[0] for r in months])).select(
        "unique_order_id", rank.alias("old_rank"), F.struct(*columns).alias("old"))
    better = (arriving.select("unique_order_id", rank.alias("rank"), F.struct(*columns).alias("new"))
              .join(held, "unique_order_id", "left").where("old IS NULL OR rank < old_rank"))
    # A replaced order stays in its partition.
    rows = better.select(F.explode(F.array(
        F.struct(F.lit("added").alias("change"), F.col("new").withField(MONTH, F.coalesce(f"old.{MONTH}", f"new.{MONTH}")).alias("row")),
        F.struct(F.lit("removed").alias("change"), F.col("old").alias("row")))).alias("c")).where("c.row IS NOT NULL")
    changes = warehouse.overwrite(rows.select("c.change", "c.row.*"), *CHANGES)

    touched = [r[0] for r in changes.select(MONTH).distinct().collect()]
    gone = changes.where("change = 'removed'").select("unique_order_id")
    kept = orders.where(F.col(MONTH).isin(touched)).select(*columns).join(gone, "unique_order_id", "left_anti").select(*columns)
    merged = kept.unionByName(changes.where("change = 'added'").select(*columns))
    warehouse.replace_partitions(merged.hint("rebalance", MONTH), *ORDERS, [MONTH])
    return changes


def load_new_orders(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Take every landed file that the table's log doesn't have as done into
    the global order table, and return what changed, as ``merge_copies``.
    Rejected rows are added to quarantine."""
    spark = warehouse.spark
    landed = landed_rows_by_feed(spark, landing)
    done = warehouse.read_as(*LOG, LOG_SCHEMA).where("status = 'done'").select("source_file").distinct()
    files = union_all(rows.select("source_file", "landed_at") for rows in landed.values()).distinct()
    files = warehouse.overwrite(files.join(done, "source_file", "left_anti"), "transformed", "pending_files")
    _log(warehouse, files, "started")
    # The landing times let the scan skip what landed before.
    first, last = files.agg(F.min("landed_at"), F.max("landed_at")).first()
    pending = {feed: rows.where(F.col("landed_at").between(F.lit(first), F.lit(last)))
               .join(files.select("source_file"), "source_file", "left_semi") for feed, rows in landed.items()}
    changes = merge_copies(warehouse, conform({f: accepted_rows(r) for f, r in pending.items()}, CORRECTED, keep=("landed_at",)))
    rejected = feed_validation_result(union_all(pending.values()))
    known = warehouse.read_as(*REJECTED, rejected.schema).select("source_file").distinct()
    warehouse.append(rejected.join(known, "source_file", "left_anti").select(*rejected.columns), *REJECTED)
    _log(warehouse, files, "done")
    return changes


# ---------------------------------------------------------------- marts

MART_KEYS = {"brand": ["mobile_brand", "mobile_model"], "country": ["country"], "quarter": ["year", "quarter"]}
TOTALS = ["orders", "order_ids", "amounts", "amount", "quantities", "units"]


def _totals(orders: DataFrame, keys: list[str], sign=1) -> DataFrame:
    """What a mart row is made of, per key: orders, order ids, and amounts
    and units with the number of values in each sum."""
    day, sign = order_day("order_date"), F.lit(sign) if isinstance(sign, int) else sign
    rows = orders.select(
        *[F.year(day).alias(k) if k == "year" else quarter_label(day).alias(k) if k == "quarter" else F.col(k) for k in keys],
        sign.cast("long").alias("n"), F.col("order_id").isNotNull().cast("long").alias("id"), "total_price_usd",
        quantity_number("quantity").alias("quantity"))
    return rows.groupBy(*keys).agg(
        F.sum("n").alias("orders"), F.sum(F.col("n") * F.col("id")).alias("order_ids"),
        F.sum(F.when(F.col("total_price_usd").isNotNull(), F.col("n")).otherwise(0)).alias("amounts"),
        F.coalesce(F.sum(F.when(F.col("n") > 0, F.col("total_price_usd")).otherwise(-F.col("total_price_usd"))), F.lit(0))
        .cast(schemas.USD).alias("amount"),
        F.sum(F.when(F.col("quantity").isNotNull(), F.col("n")).otherwise(0)).alias("quantities"),
        F.coalesce(F.sum(F.col("n") * F.col("quantity")), F.lit(0.0)).alias("units"))


def _mart(totals: DataFrame, kind: str) -> DataFrame:
    """The published mart of the totals."""
    amount, units = F.expr("CASE WHEN amounts > 0 THEN amount END"), F.expr("CASE WHEN quantities > 0 THEN units END")
    columns = {"brand": [amount.alias("total_sales_amount"), F.col("order_ids").alias("total_orders"), units.alias("total_quantity")],
               "country": [amount.alias("total_sales_amount")],
               "quarter": [units.alias("total_sales_volume"), amount.alias("total_sales_amount")]}
    return totals.select(*MART_KEYS[kind], *columns[kind])


def publish_marts(warehouse: Warehouse) -> None:
    """Build the four marts anew from the published global orders."""
    orders = warehouse.read(*ORDERS)
    for kind, keys in MART_KEYS.items():
        totals = warehouse.overwrite(_totals(orders, keys), "curated", f"{MART_TABLES[kind]}_totals")
        warehouse.overwrite(_mart(totals, kind), "curated", MART_TABLES[kind])
    delivered = orders.where("shipping_status = 'Delivered'").select(*schemas.GLOBAL_COLUMNS, MONTH)
    _write_table(warehouse, delivered, MART_TABLES["delivered"], "curated")


def refresh_marts(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Bring the four marts up to date from the changes of one load, and
    return the rows of the brand, country and quarter marts whose orders or
    amount moved, with both figures before and after."""
    moved = []
    for kind, keys in MART_KEYS.items():
        name = f"{MART_TABLES[kind]}_totals"
        before = warehouse.read("curated", name)
        signed = _totals(changes, keys, F.when(F.col("change") == "added", 1).otherwise(-1))
        sides = before.withColumn("before", F.lit(True)).unionByName(signed.withColumn("before", F.lit(False)))
        both = sides.groupBy(*keys).agg(
            *[F.sum(c).cast(before.schema[c].dataType).alias(c) for c in TOTALS],
            *[F.coalesce(F.sum(F.when(F.col("before"), F.col(c))), F.lit(0)).cast(before.schema[c].dataType).alias(f"{c}_before")
              for c in ("orders", "amounts", "amount")])
        both = warehouse.overwrite(both, "curated", f"{MART_TABLES[kind]}_moves")
        after = warehouse.overwrite(both.where("orders > 0").select(*keys, *TOTALS), "curated", name)
        warehouse.overwrite(_mart(after, kind), "curated", MART_TABLES[kind])
        types = {"year": "int"}
        moved.append(both.select(
            F.lit(MART_TABLES[kind]).alias("mart"),
            *[(F.col(k) if k in keys else F.lit(None)).cast(types.get(k, "string")).alias(k)
              for k in ("mobile_brand", "mobile_model", "country", "year", "quarter")],
            "orders_before", F.col("orders").alias("orders_after"),
            F.expr("CASE WHEN amounts_before > 0 THEN amount_before END").alias("amount_before"),
            F.expr("CASE WHEN amounts > 0 THEN amount END").alias("amount_after"))
            .where("orders_before <> orders_after OR NOT amount_before <=> amount_after"))

    _refresh_delivered(warehouse, changes)
    return reduce(DataFrame.unionByName, moved)


def _refresh_delivered(warehouse: Warehouse, changes: DataFrame) -> None:
    """Follow the changes in the mart of delivered orders, partition by
    partition."""
    name, columns = MART_TABLES["delivered"], [*schemas.GLOBAL_COLUMNS, MONTH]
    table = warehouse.read_as("curated", name, changes.select(*columns).schema)
    touched = [r[0] for r in changes.select(MONTH).distinct().collect()]
    kept = table.where(F.col(MONTH).isin(touched)).join(
        changes.where("change = 'removed'").select("unique_order_id"), "unique_order_id", "left_anti").select(*columns)
    merged = kept.unionByName(changes.where("change = 'added' AND shipping_status = 'Delivered'").select(*columns))
    emptied = (table.where(F.col(MONTH).isin(touched)).select(MONTH).distinct()
               .join(merged.select(MONTH).distinct(), MONTH, "left_anti"))
    if emptied.isEmpty():
        warehouse.replace_partitions(merged.hint("rebalance", MONTH), "curated", name, [MONTH])
    else:  # a partition without rows can only go with a new version of the table
        _write_table(warehouse, table.where(~F.col(MONTH).isin(touched)).select(*columns).unionByName(merged), name, "curated")
