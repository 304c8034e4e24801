"""The whole refresh, from landed files to curated tables, in dependency
order: raw tables, validation and the global order table, then the star
schema and the marts, each stage reading the tables the previous one wrote.

Every stage replaces its tables, so a rerun on unchanged input rewrites
the same contents (surrogate keys and load times aside) and never doubles
rows.  A failing stage raises, and later stages are not written.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from salesloom.plans import job
from salesloom.plans.conform import CORRECTED, conform, deduplicate
from salesloom.plans.marts import publish_marts
from salesloom.plans.raw import RAW_TABLES, accepted_rows, feed_validation_result, load_raw_tables, union_all
from salesloom.plans.star import build_star
from salesloom.sources import Landing, Warehouse


def transform_raw_tables(spark: SparkSession, raw: dict, warehouse: Warehouse, insert_dts=None) -> dict:
    """Raw tables (by feed) to the quarantine and the global order table."""
    rejected = warehouse.overwrite(feed_validation_result(union_all(raw.values())),
                                   "quarantine", "rejected_sales_order")
    accepted = {feed: accepted_rows(rows) for feed, rows in raw.items()}
    orders = warehouse.overwrite(deduplicate(conform(accepted, CORRECTED), insert_dts),
                                 "transformed", "global_sales_order")
    return {"global_sales_order": orders, "rejected_sales_order": rejected}


def refresh(spark: SparkSession, landing: Landing, warehouse: Warehouse) -> list:
    """Run every stage; returns (table_name, row_count) per written table."""
    run_ts = datetime.now(timezone.utc)
    written = load_raw_tables(spark, landing, warehouse, run_ts)
    raw = {feed: written[table] for feed, table in RAW_TABLES.items()}
    counts = [(name, df.count()) for name, df in written.items()]
    transformed = transform_raw_tables(spark, raw, warehouse, run_ts)
    counts += [(name, df.count()) for name, df in transformed.items()]
    orders = transformed["global_sales_order"]
    counts += [(name, df.count()) for name, df in build_star(spark, orders, warehouse).items()]
    counts += [(r.mart, r.row_count) for r in publish_marts(spark, orders, warehouse).collect()]
    return counts


@job
def end_to_end_refresh(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Run the whole refresh from landed files to curated tables; one row
    per written table with its row count."""
    counts = refresh(spark, Landing(landing_dir), Warehouse.of(spark))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
