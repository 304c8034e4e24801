"""Streaming jobs.  Each ``start_*`` function starts a query on a streaming
landing area and returns the ``StreamingQuery``; ``trigger`` is passed to
``DataStreamWriter.trigger`` (``{"availableNow": True}`` drains what has
landed and stops; ``{"processingTime": "1 minute"}`` runs continuously).

Exactly-once output: every micro-batch writes only partitions named by
its own batch id or by its own landed files, with dynamic partition
overwrite, so a batch replayed after a failure rewrites the same
partitions instead of adding rows.  The file-stream checkpoint records
which files each batch took, and a restarted query resumes after the last
committed batch.

What a job must remember of each order lies in Spark's keyed state
store, under the same checkpoint.  A batch looks up only its own keys there.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesloom import schemas
from salesloom.functions import order_day
from salesloom.operators.dedup import ascending_row
from salesloom.operators.status import STATE_COLUMNS, STATE_SCHEMA, latest_per_key, merge_states
from salesloom.plans.conform import CORRECTED, conform
from salesloom.plans.raw import RAW_TABLES, accepted_rows, raw_columns, read_raw_table, union_all
from salesloom.sources import Warehouse
from salesloom.streaming.sources import landed_record_stream


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(df: DataFrame, name: str, checkpoint: str, trigger: dict, batch_fn, mode: str = "append"):
    """Start a query.  Its state, if any, is kept by RocksDB on the executors'
    disks, since it grows with the orders; a store that the session names is
    left as it is.  A query copies the session's settings when it starts, so
    the session gets its own back."""
    conf = df.sparkSession.conf
    ours = conf.get(STATE_STORE, None) is None
    if ours:
        conf.set(STATE_STORE, ROCKSDB)
    try:
        return (df.writeStream.queryName(name).outputMode(mode).option("checkpointLocation", checkpoint)
                .trigger(**trigger).foreachBatch(batch_fn).start())
    finally:
        if ours:
            conf.unset(STATE_STORE)


def _conformed(records: DataFrame) -> DataFrame:
    """Accepted records of a micro-batch, conformed, with their lineage."""
    good = records.where(~F.col("bad_file"))
    by_feed = {spec.feed: accepted_rows(good.where(F.col("feed") == spec.feed)) for spec in CORRECTED}
    return conform(by_feed, CORRECTED, keep=("source_file", "landed_at"))


# ---------------------------------------------------------------- raw ingest

def ingest_batch(warehouse: Warehouse, records: DataFrame, batch_id: int) -> None:
    """Write a micro-batch's records to the raw tables, replacing the
    partitions of its files, and record its bad France files."""
    records = records.persist()
    stamp = datetime.now(timezone.utc)
    good = records.where(~F.col("bad_file"))
    for feed, table in RAW_TABLES.items():
        rows = raw_columns(good.where(F.col("feed") == feed), stamp)
        warehouse.replace_partitions(rows, "raw", table, ["source_file"])
    bad = records.where(F.col("bad_file")).select(
        "feed", "source_file", "landed_at", F.lit("not_a_json_array").alias("reason"))
    warehouse.replace_partitions(bad, "quarantine", "bad_france_files", ["source_file"])
    records.unpersist()


def start_raw_ingest(spark: SparkSession, stream_dir: str, warehouse: Warehouse, checkpoint: str,
                     trigger: dict, max_files: int | None = None):
    records = landed_record_stream(spark, stream_dir, max_files)
    return _start(records, "raw_ingest", checkpoint, trigger,
                  lambda df, batch_id: ingest_batch(warehouse, df, batch_id))


def ingested_raw_rows(warehouse: Warehouse) -> DataFrame:
    return union_all(read_raw_table(warehouse, feed) for feed in RAW_TABLES)


# ---------------------------------------------------------------- first arrival of each order

EMITTED = "emitted_orders"
PARTIAL_TOTALS = "sales_by_country_partials"


def first_arrivals(records: DataFrame) -> DataFrame:
    """Per order key of the stream: its first row by file (landed_at, then
    source_file) and survivor order, and whether this batch brought the key.

    The state holds that row and the times of the key's first and latest
    batch.  Spark fixes a batch's ``current_timestamp`` before it runs and
    keeps it for a replay, so the two are equal only in the first batch."""
    rows = _conformed(records).withColumn("batch_time", F.current_timestamp())
    columns = [c for c in rows.columns if c not in ("unique_order_id", "batch_time")]
    order = ["landed_at", "source_file", *schemas.SURVIVOR_ORDER]
    first = ascending_row([*order, *(c for c in columns if c not in order)])
    keyed = rows.groupBy("unique_order_id").agg(
        F.expr(f"min({first})").alias("row"),
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    return keyed.select("unique_order_id", *[F.col(f"row.{c}").alias(c) for c in columns], "is_new")


def emit_batch(warehouse: Warehouse, arrivals: DataFrame, batch_id: int) -> DataFrame:
    """Write the orders whose key this batch brought; returns them as
    written."""
    emitted = arrivals.where("is_new").drop("is_new").withColumn("batch_id", F.lit(batch_id))
    warehouse.replace_partitions(emitted, "streaming", EMITTED, ["batch_id"])
    written = warehouse.spark.read.schema(emitted.schema).parquet(warehouse.path("streaming", EMITTED))
    return written.where(F.col("batch_id") == batch_id)


def start_dedup_orders(spark: SparkSession, stream_dir: str, warehouse: Warehouse, checkpoint: str,
                       trigger: dict, max_files: int | None = None):
    arrivals = first_arrivals(landed_record_stream(spark, stream_dir, max_files))
    return _start(arrivals, "dedup_orders", checkpoint, trigger,
                  lambda df, batch_id: emit_batch(warehouse, df, batch_id), mode="update")


def emitted_orders(warehouse: Warehouse) -> DataFrame:
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.CONFORMED_SCHEMA)
    return (warehouse.read_as("streaming", EMITTED, f"{columns}, source_file string, landed_at timestamp, batch_id long")
            .drop("batch_id"))


def totals_batch(warehouse: Warehouse, arrivals: DataFrame, batch_id: int) -> None:
    """Emit new orders, add their per-country count and sales as this
    batch's partial, and refresh the running totals table."""
    emitted = emit_batch(warehouse, arrivals, batch_id)
    partial = (emitted.groupBy("country")
               .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_price_usd").alias("total_sales_amount"))
               .withColumn("batch_id", F.lit(batch_id)))
    warehouse.replace_partitions(partial, "streaming", PARTIAL_TOTALS, ["batch_id"])
    warehouse.overwrite(sales_totals(warehouse), "streaming", "sales_by_country_totals")


def sales_totals(warehouse: Warehouse) -> DataFrame:
    """Running totals: the sum of every batch's partial (one row per
    country and batch)."""
    partials = warehouse.read_as("streaming", PARTIAL_TOTALS,
                                 "country string, orders long, total_sales_amount decimal(38,6), batch_id long")
    return (partials.groupBy("country")
            .agg(F.sum("orders").cast("long").alias("orders"),
                 F.sum("total_sales_amount").cast(schemas.USD).alias("total_sales_amount")))


def start_sales_by_country(spark: SparkSession, stream_dir: str, warehouse: Warehouse, checkpoint: str,
                           trigger: dict, max_files: int | None = None):
    arrivals = first_arrivals(landed_record_stream(spark, stream_dir, max_files))
    return _start(arrivals, "sales_by_country", checkpoint, trigger,
                  lambda df, batch_id: totals_batch(warehouse, df, batch_id), mode="update")


# ---------------------------------------------------------------- daily sales with a watermark

DAILY_UPDATES = "daily_sales_updates"
DAYS_SEEN = "daily_sales_days_seen"
# A row is late if its order day is more days than this behind the newest one
# among files that landed strictly earlier.
LATENESS_DAYS = 7


def daily_batch(warehouse: Warehouse, records: DataFrame, batch_id: int) -> None:
    """Write a micro-batch's daily sales without its late rows.

    The watermark follows landing times, not batches, so a batch may hold any
    number of them.  It needs only when each order day was first seen: a day is
    closed as soon as a day beyond its lateness has landed."""
    totals = (_conformed(records)
              .select("country", "landed_at", order_day("order_date").alias("order_day"), "total_price_usd")
              .where("order_day IS NOT NULL").groupBy("country", "order_day", "landed_at")
              .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_price_usd").alias("sales_amount"))).persist()
    first_seen = totals.groupBy("order_day").agg(F.min("landed_at").alias("first_landed"))
    warehouse.replace_partitions(first_seen.withColumn("batch_id", F.lit(batch_id)), "streaming", DAYS_SEEN, ["batch_id"])
    seen = Warehouse(records.sparkSession, warehouse.root).read_as(
        "streaming", DAYS_SEEN, "order_day date, first_landed timestamp, batch_id long").where(F.col("batch_id") <= batch_id)
    # One row for each calendar day, so one task can order them.
    beyond = Window.orderBy(F.unix_date("order_day")).rangeBetween(LATENESS_DAYS + 1, Window.unboundedFollowing)
    closed = (seen.groupBy("order_day").agg(F.min("first_landed").alias("first_landed"))
              .select("order_day", F.min("first_landed").over(beyond).alias("closed_at")))
    kept = (totals.join(closed, "order_day").where("closed_at IS NULL OR landed_at <= closed_at")
            .groupBy("country", "order_day")
            .agg(F.sum("orders").alias("orders"), F.sum("sales_amount").cast(schemas.USD).alias("sales_amount")))
    warehouse.replace_partitions(kept.withColumn("batch_id", F.lit(batch_id)), "streaming", DAILY_UPDATES, ["batch_id"])
    totals.unpersist()


def start_daily_sales_watermark(spark: SparkSession, stream_dir: str, warehouse: Warehouse, checkpoint: str,
                                trigger: dict, max_files: int | None = None):
    records = landed_record_stream(spark, stream_dir, max_files)
    return _start(records, "daily_sales_watermark", checkpoint, trigger,
                  lambda df, batch_id: daily_batch(warehouse, df, batch_id))


def daily_sales(warehouse: Warehouse) -> DataFrame:
    """Current daily sales: the sum of what each batch added to a day."""
    updates = warehouse.read_as("streaming", DAILY_UPDATES,
                                "country string, order_day date, orders long, sales_amount decimal(38,6), batch_id long")
    sales = F.coalesce(F.sum("sales_amount"), F.lit(0)).cast(schemas.USD)
    return updates.groupBy("country", "order_day").agg(F.sum("orders").alias("orders"), sales.alias("sales_amount"))


# ---------------------------------------------------------------- current order status

STATUS = "order_status"
STATUS_UPDATES = "order_status_updates"
# Batches between two rewrites of the state table.
MERGE_EVERY = 16


def status_batch(warehouse: Warehouse, records: DataFrame, batch_id: int) -> None:
    """Upsert a micro-batch into the order status state.

    Its state rows are written beside the state table at once, and every
    ``MERGE_EVERY`` batches the waiting ones are merged into the table, so a
    batch costs what it holds and a reader merges few of them."""
    updates = latest_per_key(_conformed(records)).withColumn("batch_id", F.lit(batch_id))
    warehouse.replace_partitions(updates, "streaming", STATUS_UPDATES, ["batch_id"])
    if (batch_id + 1) % MERGE_EVERY == 0:
        merged = merged_status(warehouse, updates.schema).withColumn("merged_through", F.lit(batch_id))
        warehouse.overwrite(merged, "streaming", STATUS)


def merged_status(warehouse: Warehouse, update_schema) -> DataFrame:
    """The state table with the updates that wait beside it merged in."""
    updates = warehouse.read_as("streaming", STATUS_UPDATES, update_schema)
    if not warehouse.exists("streaming", STATUS):
        return merge_states(updates)
    table = warehouse.read("streaming", STATUS)
    through = table.select("merged_through").first()
    waiting = updates.where(F.col("batch_id") > through.merged_through) if through else updates
    return merge_states(table.drop("merged_through").unionByName(waiting.drop("batch_id")))


def current_status(warehouse: Warehouse) -> DataFrame:
    """The current-state table: per key the row from its latest file, never
    an earlier-landed one, with the number of files that held it."""
    return merged_status(warehouse, f"{STATE_SCHEMA}, batch_id long").select(*STATE_COLUMNS)


def start_order_status_upsert(spark: SparkSession, stream_dir: str, warehouse: Warehouse, checkpoint: str,
                              trigger: dict, max_files: int | None = None):
    records = landed_record_stream(spark, stream_dir, max_files)
    return _start(records, "order_status_upsert", checkpoint, trigger,
                  lambda df, batch_id: status_batch(warehouse, df, batch_id))


# ---------------------------------------------------------------- alerts for open orders

WATCHED = "watched_orders"
ALERTS = "open_order_alerts"
CLOCK = "open_order_clock"
# Per alert: the status it looks at, and the values that mean an order still waits.
WAITING = {
    "unpaid": ("payment_status", ("pending", "failed")),
    "undelivered": ("shipping_status", ("shipped", "in transit")),
}
PATIENCE_HOURS = 30 * 24
WATCHED_SCHEMA = ("unique_order_id string, country string, alert string, waiting_since timestamp,"
                  " settled_at timestamp, due_at timestamp, due_day date, batch_id long")


def order_progress(records: DataFrame) -> DataFrame:
    """Per order of the stream and alert: when a file first showed it waiting
    (``<alert>_since``) and first showed it settled (``<alert>_settled``).
    A blank status says nothing."""
    seen = [F.max("landed_at").alias("newest")]
    for alert, (column, values) in WAITING.items():
        status = F.lower(F.trim(column))
        seen += [F.min(F.when(status.isin(*values), F.col("landed_at"))).alias(f"{alert}_since"),
                 F.min(F.when((status != "") & ~status.isin(*values), F.col("landed_at"))).alias(f"{alert}_settled")]
    return _conformed(records).groupBy("unique_order_id", "country").agg(*seen)


def _advance_clock(warehouse: Warehouse, orders: DataFrame, batch_id: int) -> tuple:
    """The newest landing time before this batch and after it, in
    microseconds (None: no row yet).  A replayed batch gets the same two."""
    last = warehouse.read_as("streaming", CLOCK, "batch_id long, before long, newest long").first()
    before = None if last is None else last.before if last.batch_id == batch_id else last.newest
    newest = max((t for t in (before, orders.agg(F.max(F.unix_micros("newest"))).first()[0]) if t is not None),
                 default=None)
    row = warehouse.spark.createDataFrame([(batch_id, before, newest)], "batch_id long, before long, newest long")
    warehouse.overwrite(row.coalesce(1), "streaming", CLOCK)
    return before, newest


def alerts_batch(warehouse: Warehouse, orders: DataFrame, batch_id: int) -> None:
    """Note the orders of this batch under the day their alert falls due, and
    raise the alerts that fall due between the newest landing time before the
    batch and the newest one now.

    Each alert falls into one such span, so it is raised once, and a batch
    reads only the due days that it passes."""
    orders = orders.persist()
    before, newest = _advance_clock(warehouse, orders, batch_id)
    per_alert = F.explode(F.array(*[
        F.struct(F.lit(alert).alias("alert"), F.col(f"{alert}_since").alias("waiting_since"),
                 F.col(f"{alert}_settled").alias("settled_at")) for alert in WAITING]))
    due = F.unix_micros("waiting_since") + PATIENCE_HOURS * 3_600_000_000
    due_day = F.date_from_unix_date(F.floor(F.unix_seconds("due_at") / 86400).cast("int"))
    watched = (orders.select("unique_order_id", "country", per_alert.alias("wait"))
               .select("unique_order_id", "country", "wait.*").where("waiting_since IS NOT NULL")
               .withColumn("due_at", F.timestamp_micros(due)).withColumn("due_day", due_day)
               .withColumn("batch_id", F.lit(batch_id).cast("long")))
    if before is not None:
        watched = watched.where(F.col("due_at") >= F.timestamp_micros(F.lit(before)))
    # Streams run without adaptive execution, which a rebalance needs; without
    # this every task would write a file for every day.
    warehouse.replace_partitions(watched.repartition("due_day"), "streaming", WATCHED, ["due_day", "batch_id"])
    orders.unpersist()
    if newest is not None:
        raised = due_alerts(warehouse, before, newest).withColumn("batch_id", F.lit(batch_id))
        warehouse.replace_partitions(raised, "streaming", ALERTS, ["batch_id"])


def due_alerts(warehouse: Warehouse, before: int | None, newest: int) -> DataFrame:
    """Alerts due from ``before`` up to, but not at, ``newest`` (both in
    microseconds) whose order was not settled by then."""
    def day(micros):
        return F.date_from_unix_date(F.lit(micros // 86_400_000_000))

    rows = warehouse.read_as("streaming", WATCHED, WATCHED_SCHEMA).where(
        (F.col("due_day") <= day(newest)) & (F.col("due_at") < F.timestamp_micros(F.lit(newest))))
    if before is not None:
        rows = rows.where((F.col("due_day") >= day(before)) & (F.col("due_at") >= F.timestamp_micros(F.lit(before))))
    return (rows.groupBy("unique_order_id", "alert", "country")
            .agg(F.min("waiting_since").alias("waiting_since"), F.min("due_at").alias("due_at"),
                 F.min("settled_at").alias("settled_at"))
            .where("settled_at IS NULL OR settled_at > due_at").drop("settled_at"))


def start_open_order_alerts(spark: SparkSession, stream_dir: str, warehouse: Warehouse, checkpoint: str,
                            trigger: dict):
    """Raise an alert for every order that stays unpaid or undelivered for 30
    days.  Files must arrive in the order of their landing times, so a batch
    takes all that have landed."""
    progress = order_progress(landed_record_stream(spark, stream_dir))
    return _start(progress, "open_order_alerts", checkpoint, trigger,
                  lambda df, batch_id: alerts_batch(warehouse, df, batch_id), mode="update")


def open_order_alerts(warehouse: Warehouse) -> DataFrame:
    """Every alert raised so far."""
    return warehouse.read_as("streaming", ALERTS, "unique_order_id string, alert string, country string,"
                             " waiting_since timestamp, due_at timestamp, batch_id long").drop("batch_id")
