"""The star schema loaded step by step, each load building on the last.

All dimensions share one table of members: dimension, key, attributes and the
load that brought the member.  A load adds the members that it is the first
to have, numbered on from the last key in the order of their attributes, and
touches no row that is there.  So keys run from 1 without gaps, and the same
loads give the same keys.  Attributes are compared as a whole, NULL equal to
NULL, so a member with a NULL is not added again by every load.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesloom import schemas
from salesloom.operators.dedup import ascending_row
from salesloom.operators.keys import dense_numbers
from salesloom.plans import job
from salesloom.plans.conform import conformed_with_lineage, deduplicate
from salesloom.plans.star import DIMENSIONS, fact
from salesloom.sources import Warehouse

MEMBERS = ("curated", "dimension_members")
MEMBER_SCHEMA = "dimension string, member_key long, attributes array<string>, first_load date"


def members_of(orders: DataFrame, *keep: str) -> DataFrame:
    """The distinct members of all dimensions that the orders have."""
    members = F.array(*[F.struct(F.lit(name.removeprefix("dim_")).alias("dimension"), F.array(*attributes).alias("attributes"))
                        for name, (_, attributes) in DIMENSIONS.items()])
    return orders.select(*keep, F.inline(members)).distinct()


def merge_members(warehouse: Warehouse, members: DataFrame, load_day: dt.date) -> None:
    """Add the members (dimension, attributes) that the table lacks."""
    known = warehouse.read_as(*MEMBERS, MEMBER_SCHEMA)
    new = members.select("dimension", "attributes").distinct().join(known, ["dimension", "attributes"], "left_anti")
    in_order = F.transform("attributes", lambda a: F.struct(a.isNull().alias("missing"), a.alias("text")))
    last = known.groupBy("dimension").agg(F.max("member_key").alias("last"))
    added = dense_numbers(new, "dimension", in_order, "nth").join(last, "dimension", "left").select(
        "dimension", (F.coalesce("last", F.lit(0)) + F.col("nth")).alias("member_key"), "attributes", F.lit(load_day).alias("first_load"))
    warehouse.append(added, *MEMBERS)


def members_by_load(conformed: DataFrame) -> DataFrame:
    """The members that each quarter's load may bring: those of the orders
    whose surviving copy, of all landed until then, landed in the quarter."""
    quarter = F.to_date(F.date_trunc("quarter", "landed_at"))
    copies = (conformed.withColumn("load_day", quarter).groupBy("unique_order_id", "load_day")
              .agg(F.expr(f"min({ascending_row(schemas.SURVIVOR_ORDER)})").alias("row")))
    so_far = F.min("row").over(Window.partitionBy("unique_order_id").orderBy("load_day"))
    surviving = copies.withColumn("so_far", so_far).where("row = so_far")
    return members_of(surviving.select("load_day", "row.*"), "load_day")


def dimension_of(members: DataFrame, name: str) -> DataFrame:
    """One dimension of the table, with a column for each attribute."""
    key, attributes = DIMENSIONS[name]
    return members.where(F.col("dimension") == name.removeprefix("dim_")).select(
        F.col("member_key").alias(key), *[F.col("attributes")[i].alias(a) for i, a in enumerate(attributes)])


@job
def star_schema_quarterly_loads(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load the star schema quarter by quarter as files landed, then write
    the sales fact with the keys; returns all members."""
    warehouse = Warehouse.of(spark)
    conformed = conformed_with_lineage(spark, landing_dir)
    arriving = warehouse.overwrite(members_by_load(conformed), "curated", "arriving_members")
    warehouse.overwrite(spark.createDataFrame([], MEMBER_SCHEMA), *MEMBERS)
    for (day,) in sorted(arriving.select("load_day").distinct().collect()):
        merge_members(warehouse, arriving.where(F.col("load_day") == F.lit(day)), day)
    members = warehouse.read_as(*MEMBERS, MEMBER_SCHEMA)
    dims = {name: dimension_of(members, name) for name in DIMENSIONS}
    warehouse.overwrite(fact(deduplicate(conformed), dims), "curated", "fct_sales_order_loads")
    return members
