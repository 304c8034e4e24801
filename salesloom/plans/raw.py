"""Landed files to raw tables, and the load rules that guard them.

``landed_rows`` puts the three feeds into one text layout, one row per
order record: India's sixteen CSV fields as given, USA's typed fields as
plain text (decimals with two places, dates as yyyy-MM-dd, the buyer from
``custome_name`` when set, else ``customer_name``), and the records of
every France body that is a JSON array.  This is a narrow, shuffle-free
projection over the three scans.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom import schemas
from salesloom.plans import job
from salesloom.functions import is_plain_number_sql, is_valid_order_date_sql
from salesloom.sources import FileLanding, Landing, Warehouse, read_feed_france, read_feed_india, read_feed_usa
from salesloom.sources.france import france_file_status, france_order_records

RAW_TABLES = {
    "INDIA": "raw_india_sales_order",
    "USA": "raw_usa_sales_order",
    "FRANCE": "raw_france_sales_order",
}
LINEAGE = ["source_file", "landed_at"]


def india_rows(india: DataFrame) -> DataFrame:
    renamed = {"gst": "tax", "mobile": "contact_number"}
    return india.selectExpr(
        "'INDIA' AS feed",
        *[f"{c} AS {renamed[c]}" if c in renamed else c for c in schemas.INDIA_FIELDS],
        *LINEAGE,
    )


def usa_rows(usa: DataFrame) -> DataFrame:
    def text(c):
        return F.col(c).cast("string")

    fields = {
        "order_id": text("order_id"),
        "customer_name": F.coalesce("custome_name", "customer_name"),
        "mobile_model": text("mobile_model"),
        "quantity": text("quantity"),
        "price_per_unit": text("price_per_unit"),
        "total_price": text("total_price"),
        "promotion_code": text("promotion_code"),
        "order_amount": text("order_amount"),
        "tax": text("tax"),
        "order_date": F.date_format("order_date", "yyyy-MM-dd"),
        "payment_status": text("payment_status"),
        "shipping_status": text("shipping_status"),
        "payment_method": text("payment_method"),
        "payment_provider": text("payment_provider"),
        "contact_number": text("phone"),
        "delivery_address": text("delivery_address"),
    }
    return usa.select(F.lit("USA").alias("feed"),
                      *[fields[c].alias(c) for c in schemas.RAW_FIELDS], *LINEAGE)


def france_rows(france: DataFrame) -> DataFrame:
    records = france_order_records(france)
    return records.select(F.lit("FRANCE").alias("feed"), *schemas.RAW_FIELDS, *LINEAGE)


FEED_READERS = {
    "INDIA": lambda spark, landing: india_rows(read_feed_india(spark, landing)),
    "USA": lambda spark, landing: usa_rows(read_feed_usa(spark, landing)),
    "FRANCE": lambda spark, landing: france_rows(read_feed_france(spark, landing)),
}


def landed_rows_by_feed(spark: SparkSession, landing: Landing, feeds=("INDIA", "USA", "FRANCE")) -> dict:
    """Each feed's landed records in the raw text layout, by feed name."""
    return {feed: FEED_READERS[feed](spark, landing) for feed in feeds}


def union_all(frames) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def landed_rows(spark: SparkSession, landing: Landing, feeds=("INDIA", "USA", "FRANCE")) -> DataFrame:
    """All landed order records in the raw text layout, with their file's
    ``source_file`` and ``landed_at``; repeats kept."""
    return union_all(landed_rows_by_feed(spark, landing, feeds).values())


def raw_columns(rows: DataFrame, insert_dts=None) -> DataFrame:
    """The raw-table layout: landed rows stamped with the load time."""
    stamp = F.current_timestamp() if insert_dts is None else F.lit(insert_dts).cast("timestamp")
    return rows.select("feed", *schemas.RAW_FIELDS, "source_file", stamp.alias("insert_dts"))


def bad_france_files(france: DataFrame) -> DataFrame:
    """France files whose body is not a JSON array."""
    status = france_file_status(france)
    return status.where(~F.col("valid")).select(
        F.lit("FRANCE").alias("feed"), "source_file", "landed_at",
        F.lit("not_a_json_array").alias("reason"))


# ---------------------------------------------------------------- validation

def rejection_reason_sql(max_length: int = 1000) -> str:
    """SQL for the first load rule a raw row breaks, or NULL when it breaks
    none: a missing order id, a field over ``max_length`` characters, a
    number field that is not a plain number, or a date that is not a real
    date in an accepted form."""
    too_long = " OR ".join(f"coalesce(length({c}) > {max_length}, false)" for c in schemas.RAW_FIELDS)
    bad_number = " OR ".join(f"({c} IS NOT NULL AND NOT coalesce({is_plain_number_sql(c)}, false))"
                             for c in schemas.NUMBER_FIELDS)
    return ("CASE WHEN order_id IS NULL OR trim(order_id) = '' THEN 'missing_order_id'"
            f" WHEN {too_long} THEN 'too_long'"
            f" WHEN {bad_number} THEN 'bad_number'"
            f" WHEN NOT {is_valid_order_date_sql('order_date')} THEN 'bad_date' END")


def rejection_reason():
    return F.expr(rejection_reason_sql())


def with_reason(rows: DataFrame) -> DataFrame:
    return rows.withColumn("reason", rejection_reason())


def accepted_rows(rows: DataFrame) -> DataFrame:
    """Landed rows that pass every load rule (repeats kept)."""
    return rows.where(f"({rejection_reason_sql()}) IS NULL")


def rejected_rows(rows: DataFrame) -> DataFrame:
    return with_reason(rows).where(F.col("reason").isNotNull())


def feed_validation_result(rows: DataFrame) -> DataFrame:
    return rejected_rows(rows).select("feed", "source_file", "order_id", "reason")


# ---------------------------------------------------------------- jobs

def load_raw_tables(spark: SparkSession, landing: Landing, warehouse: Warehouse,
                    insert_dts=None) -> dict:
    """Replace the three raw tables with every landed record, and the bad
    France file list; returns the written tables."""
    stamp = insert_dts if insert_dts is not None else datetime.now(timezone.utc)
    landed = landed_rows_by_feed(spark, landing)
    writes = [(raw_columns(rows, stamp), "raw", RAW_TABLES[feed]) for feed, rows in landed.items()]
    written = dict(zip((RAW_TABLES[feed] for feed in landed), warehouse.overwrite_all(writes)))
    # Files that gave rows are good, so only the others are parsed again.
    loaded = written[RAW_TABLES["FRANCE"]].select("source_file").distinct()
    rest = read_feed_france(spark, landing).join(loaded, "source_file", "left_anti")
    written["bad_france_files"] = warehouse.overwrite(bad_france_files(rest), "quarantine", "bad_france_files")
    return written


def read_raw_table(warehouse: Warehouse, feed: str) -> DataFrame:
    """A raw table in the raw layout: text as it landed, also where a file's
    name looks like a number, and the load time."""
    columns = ", ".join(f"{c} {'timestamp' if c == 'insert_dts' else 'string'}" for c in schemas.RAW_COLUMNS)
    return warehouse.read_as("raw", RAW_TABLES[feed], columns).select(*schemas.RAW_COLUMNS)


@job
def raw_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load the landed India, USA and France order files into three raw text
    tables (replacing earlier contents) and return all raw rows."""
    written = load_raw_tables(spark, Landing(landing_dir), Warehouse.of(spark))
    return union_all(written[table] for table in RAW_TABLES.values())


@job
def landed_files_load(spark: SparkSession, folder: str) -> DataFrame:
    """``raw_load`` over a folder of the order files themselves: CSV,
    Parquet and JSON side by side.  A France file that is not a JSON array
    goes to quarantine and adds no rows."""
    written = load_raw_tables(spark, FileLanding(folder), Warehouse.of(spark))
    return union_all(written[table] for table in RAW_TABLES.values())


@job
def feed_validation(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Check every raw row against the load rules; write the rejected rows,
    with the first broken rule, to the quarantine table and return them."""
    rows = landed_rows(spark, Landing(landing_dir))
    wh = Warehouse.of(spark)
    return wh.overwrite(feed_validation_result(rows), "quarantine", "rejected_sales_order")


# ---------------------------------------------------------------- DuckDB SQL stating each result
# DuckDB statements over the landed tables (registered as views under their
# names) that state what the jobs above return; tests compare the two.

LANDED_ROWS_CTE = r"""
landed AS (
  SELECT 'INDIA' AS feed, order_id, customer_name, mobile_model, quantity, price_per_unit,
         total_price, promotion_code, order_amount, gst AS tax, order_date, payment_status,
         shipping_status, payment_method, payment_provider, mobile AS contact_number,
         delivery_address, source_file, landed_at
  FROM feed_india
  UNION ALL
  SELECT 'USA', order_id, coalesce(custome_name, customer_name), mobile_model,
         CAST(quantity AS VARCHAR), CAST(price_per_unit AS VARCHAR), CAST(total_price AS VARCHAR),
         promotion_code, CAST(order_amount AS VARCHAR), CAST(tax AS VARCHAR),
         strftime(order_date, '%Y-%m-%d'), payment_status, shipping_status, payment_method,
         payment_provider, phone, delivery_address, source_file, landed_at
  FROM feed_usa
  UNION ALL
  SELECT 'FRANCE', e->>'$."Order ID"', e->>'$."Customer Name"', e->>'$."Mobile Model"',
         e->>'$."Quantity"', e->>'$."Price per Unit"', e->>'$."Total Price"',
         e->>'$."Promotion Code"', e->>'$."Order Amount"', e->>'$."Tax"', e->>'$."Order Date"',
         e->>'$."Payment Status"', e->>'$."Shipping Status"', e->>'$."Payment Method"',
         e->>'$."Payment Provider"', e->>'$."Phone"', e->>'$."Delivery Address"',
         source_file, landed_at
  FROM (SELECT source_file, landed_at, unnest(from_json(body, '["JSON"]')) AS e
        FROM feed_france WHERE json_valid(body) AND json_type(body) = 'ARRAY')
)"""

VALIDATED_CTE = r"""
validated AS (
  SELECT *, CASE
    WHEN order_id IS NULL OR trim(order_id) = '' THEN 'missing_order_id'
    WHEN greatest(length(order_id), length(customer_name), length(mobile_model), length(quantity),
                  length(price_per_unit), length(total_price), length(promotion_code),
                  length(order_amount), length(tax), length(order_date), length(payment_status),
                  length(shipping_status), length(payment_method), length(payment_provider),
                  length(contact_number), length(delivery_address)) > 1000 THEN 'too_long'
    WHEN (quantity IS NOT NULL AND NOT regexp_full_match(trim(quantity), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'))
      OR (price_per_unit IS NOT NULL AND NOT regexp_full_match(trim(price_per_unit), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'))
      OR (total_price IS NOT NULL AND NOT regexp_full_match(trim(total_price), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'))
      OR (order_amount IS NOT NULL AND NOT regexp_full_match(trim(order_amount), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'))
      OR (tax IS NOT NULL AND NOT regexp_full_match(trim(tax), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'))
      THEN 'bad_number'
    WHEN order_date IS NOT NULL AND (CASE
        WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_date, '%Y-%m-%d')
        WHEN regexp_full_match(order_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(order_date, '%d-%m-%Y')
        WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(order_date, '%d/%m/%Y')
      END) IS NULL THEN 'bad_date'
  END AS reason
  FROM landed
),
accepted AS (SELECT * EXCLUDE (reason) FROM validated WHERE reason IS NULL)"""

FEED_VALIDATION_SQL = ("WITH " + LANDED_ROWS_CTE + "," + VALIDATED_CTE +
                       "\nSELECT feed, source_file, order_id, reason FROM validated WHERE reason IS NOT NULL")


# ---------------------------------------------------------------- incremental load

LOG_COLUMNS = ["source_file", "feed", "status", "logged_at"]


def landed_files(spark: SparkSession, landing: Landing) -> DataFrame:
    """Distinct (feed, source_file) of every landed file, feed in lower case
    as the load log writes it."""
    parts = [read_feed_india(spark, landing).select(F.lit("india").alias("feed"), "source_file"),
             read_feed_usa(spark, landing).select(F.lit("usa").alias("feed"), "source_file"),
             read_feed_france(spark, landing).select(F.lit("france").alias("feed"), "source_file")]
    return union_all(parts).distinct()


def load_new_files(spark: SparkSession, landing: Landing, warehouse: Warehouse, insert_dts=None) -> DataFrame:
    """Load every landed file the warehouse load log does not mark ``done``,
    and files marked so whose rows the raw tables lack.

    Each file is logged ``started`` before and ``done`` after the write.
    New files are added to the raw tables; a table that holds rows of a file
    cut off mid-load is rewritten without them, so rows are never doubled.
    Returns the rows of the files that were not done."""
    stamp = insert_dts if insert_dts is not None else datetime.now(timezone.utc)
    log = warehouse.read("raw", "load_log")
    done = log.where(F.col("status") == "done").select("source_file", F.lit(True).alias("done")).distinct()
    held = {feed: read_raw_table(warehouse, feed).select("source_file").distinct()
            for feed in RAW_TABLES if warehouse.exists("raw", RAW_TABLES[feed])}
    loaded = union_all([spark.createDataFrame([], "source_file string"), *held.values()]).withColumn("held", F.lit(True))
    pending = warehouse.overwrite(
        landed_files(spark, landing).join(done, "source_file", "left").join(loaded, "source_file", "left")
        .where("done IS NULL OR held IS NULL"), "raw", "load_pending")
    warehouse.append(pending.select("source_file", "feed", F.lit("started").alias("status"),
                                    F.lit(stamp).cast("timestamp").alias("logged_at")), "raw", "load_log")
    added = []
    for feed, rows in landed_rows_by_feed(spark, landing).items():
        files = pending.where(F.col("feed") == feed.lower())
        todo = raw_columns(rows.join(files.select("source_file"), "source_file", "left_semi"), stamp)
        if feed not in held:
            warehouse.overwrite(todo, "raw", RAW_TABLES[feed])
        elif files.where("held").limit(1).count():
            kept = read_raw_table(warehouse, feed).join(files.select("source_file"), "source_file", "left_anti")
            warehouse.overwrite(kept.select(*todo.columns).unionByName(todo), "raw", RAW_TABLES[feed])
        else:
            warehouse.append(todo, "raw", RAW_TABLES[feed])
        added.append(read_raw_table(warehouse, feed).join(
            files.where("done IS NULL").select("source_file"), "source_file", "left_semi"))
    warehouse.append(pending.select("source_file", "feed", F.lit("done").alias("status"),
                                    F.current_timestamp().alias("logged_at")), "raw", "load_log")
    return union_all(added).select(*schemas.RAW_COLUMNS)


@job
def incremental_raw_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Restart the raw load after a stop and return the rows it adds.  A
    warehouse without a load log starts from the landing's (the record of
    earlier runs); then only landed files not marked done are loaded,
    replacing rows of partly loaded files."""
    from salesloom.sources.feeds import read_load_log

    landing = Landing(landing_dir)
    wh = Warehouse.of(spark)
    if not wh.exists("raw", "load_log"):
        wh.overwrite(read_load_log(spark, landing).select(*LOG_COLUMNS), "raw", "load_log")
    return load_new_files(spark, landing, wh)
