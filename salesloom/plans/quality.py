"""Load tracing and data-quality reports over landed, raw and conformed
rows: what landed, what was rejected and why, what arrived late or twice,
and how each order's status moved between files."""

from decimal import ROUND_HALF_UP, Decimal, localcontext
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesloom import schemas
from salesloom.plans import job
from salesloom.functions import model_part_count, order_day
from salesloom.operators.status import STATE_COLUMNS, STATE_SCHEMA, latest_per_key, merge_states
from salesloom.plans.conform import (
    AS_WRITTEN, CORRECTED, GLOBAL_ORDERS_CTE, conformed_cte, conformed_with_lineage, global_orders,
    global_orders_with,
)
from salesloom.plans.marts import ORDER_DAY_SQL
from salesloom.plans.raw import LANDED_ROWS_CTE, VALIDATED_CTE
from salesloom.plans.raw import accepted_rows, landed_files, landed_rows, rejected_rows, with_reason
from salesloom.sources import Landing, Warehouse, read_feed_france, read_feed_india, read_feed_usa
from salesloom.sources.france import france_file_status, france_order_records as records_of_files


def manifest(spark: SparkSession, landing: Landing) -> DataFrame:
    """One row per landed file: feed, source_file, landed_at, number of
    order records (NULL for a France body that is not a JSON array), valid."""
    def tabular(df, feed):
        return (df.groupBy("source_file")
                .agg(F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("order_rows"))
                .select(F.lit(feed).alias("feed"), "source_file", "landed_at", "order_rows",
                        F.lit(True).alias("valid")))
    france = france_file_status(read_feed_france(spark, landing)).select(
        F.lit("FRANCE").alias("feed"), "source_file", "landed_at", "order_rows", "valid")
    return (tabular(read_feed_india(spark, landing), "INDIA")
            .unionByName(tabular(read_feed_usa(spark, landing), "USA"))
            .unionByName(france))


@job
def landing_manifest(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List every landed order file with its feed, landing time and number
    of order records, flagging France files that cannot be parsed."""
    return manifest(spark, Landing(landing_dir))


@job
def france_order_records(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One text row per order object of the France JSON files, with the
    record's file and 1-based position."""
    return records_of_files(read_feed_france(spark, Landing(landing_dir))).drop("landed_at")


@job
def feed_freshness(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per feed: files landed, latest landing time, latest order date."""
    landing = Landing(landing_dir)
    files = manifest(spark, landing).groupBy("feed").agg(
        F.count(F.lit(1)).alias("files"), F.max("landed_at").alias("last_landed_at"))
    latest = (accepted_rows(landed_rows(spark, landing))
              .groupBy("feed").agg(F.max(order_day("order_date")).alias("latest_order_date")))
    return files.join(latest, "feed", "left").select("feed", "files", "last_landed_at", "latest_order_date")


@job
def file_reconciliation(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per landed file: records landed, rejected and accepted, and the
    orders first seen in it (files ordered by landing time, then name)."""
    landing = Landing(landing_dir)
    files = manifest(spark, landing)
    rows = landed_rows(spark, landing)
    counts = (with_reason(rows).groupBy("source_file")
              .agg(F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected_rows"),
                   F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted_rows")))
    first_file = (accepted_rows(rows)
                  .select(F.concat(F.col("feed"), F.col("order_id")).alias("unique_order_id"),
                          "landed_at", "source_file")
                  .groupBy("unique_order_id")
                  .agg(F.min(F.struct("landed_at", "source_file")).alias("first"))
                  .groupBy(F.col("first.source_file").alias("source_file"))
                  .agg(F.count(F.lit(1)).alias("first_seen_orders")))
    out = files.join(counts, "source_file", "left").join(first_file, "source_file", "left")
    return out.select("feed", "source_file", F.col("order_rows").alias("landed_rows"),
                      F.coalesce("rejected_rows", F.lit(0)).alias("rejected_rows"),
                      F.coalesce("accepted_rows", F.lit(0)).alias("accepted_rows"),
                      F.coalesce("first_seen_orders", F.lit(0)).alias("first_seen_orders"))


@job
def model_part_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Accepted raw rows per feed by the number of ``/`` parts of their model."""
    rows = accepted_rows(landed_rows(spark, Landing(landing_dir)))
    return (rows.select("feed", model_part_count(F.col("mobile_model")).alias("parts"))
            .groupBy("feed", "parts").agg(F.count(F.lit(1)).alias("rows")))


@job
def rejected_rows_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rejected row counts per landed file and reason."""
    rows = rejected_rows(landed_rows(spark, Landing(landing_dir)))
    return rows.groupBy("feed", "source_file", "reason").agg(F.count(F.lit(1)).alias("rows"))


@job
def late_arrivals(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Accepted rows that landed more than 30 days after their order date
    (UTC calendar date of the landing time)."""
    rows = accepted_rows(landed_rows(spark, Landing(landing_dir)))
    landed_day = F.date_from_unix_date(F.floor(F.unix_micros("landed_at") / F.lit(86_400_000_000)).cast("int"))
    dated = rows.select("feed", "source_file", "order_id", order_day("order_date").alias("order_date"),
                        "landed_at", landed_day.alias("landed_day"))
    return (dated.where(F.col("order_date").isNotNull())
            .withColumn("days_late", F.datediff("landed_day", "order_date").cast("int"))
            .where(F.col("days_late") > 30)
            .select("feed", "source_file", "order_id", "order_date", "landed_at", "days_late"))


# Amount texts that the decimal widths below hold as they are.
NARROW_AMOUNT = "^ *[+-]?0*[0-9]{0,10}([.][0-9]{0,4}0*)? *$"


@F.arrow_udf(T.StructType([T.StructField("issue", T.StringType()), T.StructField("difference", schemas.USD)]))
def _issues_of_wide_amounts(amounts: pa.Array) -> pa.Array:
    """``amount_issues`` for quantity, price, total, order amount and tax of
    any length, given as lists of texts; NULL for rows without a list."""
    found = []
    with localcontext(prec=5000, rounding=ROUND_HALF_UP):
        for texts in amounts.to_pylist():
            issue = difference = None
            if texts:
                q, p, t, a, tax = (None if x is None else Decimal(x.strip(" ")) for x in texts)
                if any(v is not None and v < 0 for v in (q, p, t, a, tax)):
                    issue = "negative"
                elif None not in (q, p, t) and q * p != t:
                    issue, difference = "total_mismatch", (t - q * p).quantize(Decimal("0.000001"))
                elif None not in (a, t) and a > t:
                    issue = "amount_above_total"
            fits = difference is not None and abs(difference) < 10 ** 32
            found.append({"issue": issue, "difference": difference if fits else None})
    return pa.array(found, pa.struct([("issue", pa.string()), ("difference", pa.decimal128(38, 6))]))


def amount_issues(rows: DataFrame) -> DataFrame:
    """The first contradiction among each row's amounts, compared exactly.
    Few amounts are too long for decimals; only those rows go to Python."""
    q, p, t, a, tx = (F.expr(f"try_cast(trim({c}) AS decimal(14,4))") for c in schemas.NUMBER_FIELDS)
    negative = F.lit(False)
    for v in (q, p, t, a, tx):
        negative = negative | F.coalesce(v < 0, F.lit(False))
    mismatch = F.coalesce(q * p != t, F.lit(False))
    above = F.coalesce(a > t, F.lit(False))
    narrow = " AND ".join(f"coalesce({c} RLIKE '{NARROW_AMOUNT}', true)" for c in schemas.NUMBER_FIELDS)
    wide = _issues_of_wide_amounts(F.when(~F.expr(narrow), F.array(*schemas.NUMBER_FIELDS)))
    checked = rows.withColumn("narrow", F.expr(narrow)).withColumn("wide", wide).select(
        "feed", "source_file", "order_id",
        F.when(~F.col("narrow"), F.col("wide.issue")).when(negative, F.lit("negative")).when(mismatch, F.lit("total_mismatch"))
        .when(above, F.lit("amount_above_total")).alias("issue"),
        F.when(F.col("narrow"), (t - q * p).cast(schemas.USD)).otherwise(F.col("wide.difference")).alias("difference"))
    return checked.where(F.col("issue").isNotNull()).withColumn(
        "difference", F.when(F.col("issue") == "total_mismatch", F.col("difference")))


@job
def amount_consistency_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Accepted rows whose amounts contradict each other in their own
    currency: a negative amount, a total that is not price times quantity,
    or an order amount above the total."""
    return amount_issues(accepted_rows(landed_rows(spark, Landing(landing_dir))))


def duplicates(conformed: DataFrame) -> DataFrame:
    versions = (conformed.groupBy(*schemas.CONFORMED_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
                .groupBy("unique_order_id").agg(F.count(F.lit(1)).alias("versions")))
    per_key = (conformed.groupBy("unique_order_id")
               .agg(F.first("country").alias("country"), F.count(F.lit(1)).alias("row_count"),
                    F.count_distinct("source_file").alias("file_count"))
               .where(F.col("row_count") >= 2))
    return (per_key.join(versions, "unique_order_id")
            .select("unique_order_id", "country", "row_count", "versions",
                    (F.col("versions") > 1).alias("conflicting"), "file_count"))


@job
def duplicate_order_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Orders that arrive more than once, and whether their copies disagree."""
    return duplicates(conformed_with_lineage(spark, landing_dir))


def upsert_order_status(spark: SparkSession, landing_dir: str, warehouse: Warehouse, table: str) -> DataFrame:
    """Merge the files that ``table`` has not taken yet into its state, and
    return the state. Orders stay after their file has left the landing
    folder. A file is marked as taken after the state is written, and merging
    it twice changes nothing, so a stopped run can be repeated."""
    taken = warehouse.read_as("curated", f"{table}_files", "feed string, source_file string")
    new = warehouse.overwrite(landed_files(spark, Landing(landing_dir)).join(taken, ["feed", "source_file"], "left_anti"),
                              "staging", f"{table}_new_files")
    state = warehouse.read_as("curated", table, STATE_SCHEMA)
    if new.limit(1).count():
        rows = conformed_with_lineage(spark, landing_dir).join(new.select("source_file").distinct(), "source_file", "left_semi")
        state = warehouse.overwrite(merge_states(state.unionByName(latest_per_key(rows))), "curated", table)
        warehouse.overwrite(taken.unionByName(new), "curated", f"{table}_files")
    return state


@job
def latest_order_status(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Upsert every order's latest shipping and payment status into the
    current-state table of the landing folder and return it."""
    table = f"order_status_current_{sha256(landing_dir.rstrip('/').encode()).hexdigest()[:16]}"
    return upsert_order_status(spark, landing_dir, Warehouse.of(spark), table).select(*STATE_COLUMNS)


def status_changes(conformed: DataFrame) -> DataFrame:
    grouped = conformed.groupBy("unique_order_id").agg(
        F.array_sort(F.collect_set("shipping_status")).alias("statuses"),
        F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at"))
    return (grouped.withColumn("status_count", F.size("statuses")).where(F.col("status_count") >= 2)
            .select("unique_order_id", "statuses", "status_count", "first_landed_at", "last_landed_at"))


@job
def order_status_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Orders whose shipping status differs between their copies."""
    return status_changes(conformed_with_lineage(spark, landing_dir))


def compare_versions(corrected: DataFrame, written: DataFrame) -> DataFrame:
    def side(df, prefix):
        return df.groupBy("country").agg(
            F.count(F.lit(1)).alias(f"{prefix}_orders"), F.sum("total_price_usd").alias(f"{prefix}_sales"),
            F.sum("tax").alias(f"{prefix}_tax"))
    out = side(corrected, "corrected").join(side(written, "written"), "country", "full")
    return out.select("country", F.coalesce("corrected_orders", F.lit(0)).alias("corrected_orders"),
                      F.coalesce("written_orders", F.lit(0)).alias("written_orders"),
                      "corrected_sales", "written_sales", "corrected_tax", "written_tax")


@job
def as_written_comparison(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per country, the corrected global orders against the earlier
    scripts' output: order counts, sales and tax on each side."""
    return compare_versions(global_orders(spark, landing_dir, CORRECTED),
                            global_orders(spark, landing_dir, AS_WRITTEN))


# ---------------------------------------------------------------- DuckDB SQL stating each result

_RAW_WITH = "WITH " + LANDED_ROWS_CTE + "," + VALIDATED_CTE + "\n"
_LANDED_DAY = ORDER_DAY_SQL

MODEL_PART_COUNTS_SQL = _RAW_WITH + """
SELECT feed, CAST(CASE WHEN mobile_model IS NOT NULL THEN len(string_split(mobile_model, '/')) END AS INTEGER) AS parts,
       count(*) AS rows
FROM accepted GROUP BY ALL"""

REJECTED_ROWS_SUMMARY_SQL = _RAW_WITH + """
SELECT feed, source_file, reason, count(*) AS rows FROM validated WHERE reason IS NOT NULL GROUP BY ALL"""

LATE_ARRIVALS_SQL = _RAW_WITH + f""", dated AS (
  SELECT feed, source_file, order_id, {_LANDED_DAY} AS order_date, landed_at,
         CAST(timezone('UTC', landed_at) AS DATE) AS landed_day
  FROM accepted)
SELECT feed, source_file, order_id, order_date, landed_at,
       CAST(date_diff('day', order_date, landed_day) AS INTEGER) AS days_late
FROM dated WHERE order_date IS NOT NULL AND date_diff('day', order_date, landed_day) > 30"""

AMOUNT_CONSISTENCY_CHECK_SQL = _RAW_WITH + """, nums AS (
  SELECT feed, source_file, order_id,
         CAST(trim(quantity) AS DECIMAL(14,4)) AS q,
         CAST(trim(price_per_unit) AS DECIMAL(24,6)) AS p,
         CAST(trim(total_price) AS DECIMAL(24,6)) AS t,
         CAST(trim(order_amount) AS DECIMAL(24,6)) AS a,
         CAST(trim(tax) AS DECIMAL(24,6)) AS x
  FROM accepted),
issues AS (
  SELECT *, CASE
    WHEN coalesce(q < 0, false) OR coalesce(p < 0, false) OR coalesce(t < 0, false)
         OR coalesce(a < 0, false) OR coalesce(x < 0, false) THEN 'negative'
    WHEN coalesce(q * p != t, false) THEN 'total_mismatch'
    WHEN coalesce(a > t, false) THEN 'amount_above_total' END AS issue
  FROM nums)
SELECT feed, source_file, order_id, issue,
       CASE WHEN issue = 'total_mismatch' THEN CAST(t - q * p AS DECIMAL(38,6)) END AS difference
FROM issues WHERE issue IS NOT NULL"""

DUPLICATE_ORDER_REPORT_SQL = global_orders_with() + f"""
, versions AS (SELECT unique_order_id, count(*) AS versions
               FROM (SELECT DISTINCT {", ".join(schemas.CONFORMED_COLUMNS)} FROM conformed) GROUP BY ALL)
SELECT c.unique_order_id, any_value(c.country) AS country, count(*) AS row_count, any_value(v.versions) AS versions,
       any_value(v.versions) > 1 AS conflicting, count(DISTINCT c.source_file) AS file_count
FROM conformed c JOIN versions v USING (unique_order_id)
GROUP BY c.unique_order_id HAVING count(*) >= 2"""

ORDER_STATUS_CHANGES_SQL = global_orders_with() + """
SELECT unique_order_id, statuses, CAST(len(statuses) AS INTEGER) AS status_count, first_landed_at, last_landed_at
FROM (SELECT unique_order_id,
             list_sort(list_distinct(list(shipping_status) FILTER (WHERE shipping_status IS NOT NULL))) AS statuses,
             min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
      FROM conformed GROUP BY ALL)
WHERE len(statuses) >= 2"""

LATEST_ORDER_STATUS_SQL = global_orders_with() + """
SELECT unique_order_id, country, shipping_status, payment_status, source_file, landed_at,
       count(DISTINCT source_file) OVER (PARTITION BY unique_order_id) AS versions
FROM conformed
QUALIFY row_number() OVER (PARTITION BY unique_order_id ORDER BY landed_at DESC, source_file DESC,
                           shipping_status ASC NULLS LAST, payment_status ASC NULLS LAST) = 1"""

_MANIFEST_CTE = """
manifest AS (
  SELECT 'INDIA' AS feed, source_file, max(landed_at) AS landed_at, count(*) AS order_rows, true AS valid
  FROM feed_india GROUP BY source_file
  UNION ALL
  SELECT 'USA', source_file, max(landed_at), count(*), true FROM feed_usa GROUP BY source_file
  UNION ALL
  SELECT 'FRANCE', source_file, landed_at,
         CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY' THEN json_array_length(body) END END,
         CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
  FROM feed_france)"""

LANDING_MANIFEST_SQL = "WITH " + _MANIFEST_CTE + "\nSELECT * FROM manifest"

FEED_FRESHNESS_SQL = _RAW_WITH.rstrip() + "," + _MANIFEST_CTE + f"""
SELECT m.feed, m.files, m.last_landed_at, l.latest_order_date
FROM (SELECT feed, count(*) AS files, max(landed_at) AS last_landed_at FROM manifest GROUP BY feed) m
LEFT JOIN (SELECT feed, max({ORDER_DAY_SQL}) AS latest_order_date FROM accepted GROUP BY feed) l USING (feed)"""

FILE_RECONCILIATION_SQL = _RAW_WITH.rstrip() + "," + _MANIFEST_CTE + """,
counts AS (SELECT source_file, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected_rows,
                  count(*) FILTER (WHERE reason IS NULL) AS accepted_rows FROM validated GROUP BY source_file),
firsts AS (SELECT source_file, count(*) AS first_seen_orders FROM (
             SELECT feed || order_id AS k, arg_min(source_file, (landed_at, source_file)) AS source_file
             FROM accepted GROUP BY k) GROUP BY source_file)
SELECT m.feed, m.source_file, m.order_rows AS landed_rows, coalesce(c.rejected_rows, 0) AS rejected_rows,
       coalesce(c.accepted_rows, 0) AS accepted_rows, coalesce(f.first_seen_orders, 0) AS first_seen_orders
FROM manifest m LEFT JOIN counts c USING (source_file) LEFT JOIN firsts f USING (source_file)"""

_WRITTEN_CHAIN = (
    conformed_cte(AS_WRITTEN).replace("\nconformed AS (", "\nconformed_written AS (", 1) + "," +
    GLOBAL_ORDERS_CTE.replace("\nglobal_orders AS (", "\nglobal_orders_written AS (", 1)
    .replace("FROM conformed)", "FROM conformed_written)", 1)
)

AS_WRITTEN_COMPARISON_SQL = global_orders_with(_WRITTEN_CHAIN) + """
, c AS (SELECT country, count(*) AS n, sum(total_price_usd) AS sales, sum(tax) AS tax
        FROM global_orders GROUP BY country),
w AS (SELECT country, count(*) AS n, sum(total_price_usd) AS sales, sum(tax) AS tax
      FROM global_orders_written GROUP BY country)
SELECT coalesce(c.country, w.country) AS country, coalesce(c.n, 0) AS corrected_orders,
       coalesce(w.n, 0) AS written_orders, c.sales AS corrected_sales, w.sales AS written_sales,
       c.tax AS corrected_tax, w.tax AS written_tax
FROM c FULL OUTER JOIN w ON c.country = w.country"""
