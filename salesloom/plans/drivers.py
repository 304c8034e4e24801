"""What drove each quarter's change in sales.

Sales are summed once per quarter and cell: country, brand, model and
promotion.  A segment fixes one or more of these four.  It explains a change
well if its cells move far and in one direction: its score is its change
squared, over the sum of its cells' absolute changes.  Driver by driver, the
best segment of each quarter is taken out and the rest is searched again, so
the parts add up to the whole change.

Scores as doubles leave few segments that may be a quarter's best.  Only these
are compared exactly, so equal scores are ties whatever they were summed from.
"""

import sys
from itertools import combinations

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from salesloom.functions import order_day
from salesloom.plans import job
from salesloom.plans.conform import stored_orders
from salesloom.sources.warehouse import checkpoint_root

cloudpickle.register_pickle_by_value(sys.modules[__name__])

COLUMNS = ["country", "mobile_brand", "mobile_model", "promotion_code"]
SEGMENTS = [given for size in range(1, 5) for given in combinations(COLUMNS, size)]
PERIOD = ["year", "quarter"]
DRIVERS = 5
MONEY = "decimal(38,6)"


def quarterly_cells(orders: DataFrame) -> DataFrame:
    """Per quarter and cell, the sales of the quarter before and of this one,
    for quarters that follow another with orders."""
    day = order_day("order_date")
    sales = (orders.select((F.year(day) * 4 + F.quarter(day) - 1).alias("period"), *COLUMNS, "total_price_usd")
             .where("period IS NOT NULL").groupBy("period", *COLUMNS)
             .agg(F.coalesce(F.sum("total_price_usd"), F.lit(0)).cast(MONEY).alias("amount")).checkpoint())
    quarters = sales.select("period").distinct()
    both = quarters.join(quarters.selectExpr("period + 1 AS period"), "period")
    zero = F.lit(0).cast(MONEY)
    sides = sales.select("period", *COLUMNS, zero.alias("before"), F.col("amount").alias("after")).unionByName(
        sales.select((F.col("period") + 1).alias("period"), *COLUMNS, F.col("amount").alias("before"), zero.alias("after")))
    return (sides.join(both, "period", "left_semi").groupBy("period", *COLUMNS)
            .agg(F.sum("before").cast(MONEY).alias("before"), F.sum("after").cast(MONEY).alias("after"))
            .withColumn("change", (F.col("after") - F.col("before")).cast(MONEY)))


@F.pandas_udf(StringType())
def order_of_score(change: pd.Series, moved: pd.Series) -> pd.Series:
    """A text that sorts higher scores first, and equal ones together: sums
    of money are compared as whole numbers, without rounding."""
    def key(c, m):
        c, m = int(c.scaleb(6)), int(m.scaleb(6))
        return str(10 ** 150 - c * c * 10 ** 60 // m).zfill(151)
    return pd.Series([key(c, m) for c, m in zip(change, moved)], dtype=object)


def best_segments(cells: DataFrame) -> DataFrame:
    """The best segment of each period, as ``best``: given columns are 0 in
    ``open``, and their values come in ``value``."""
    segments = F.array(*[F.array(*[F.struct(F.lit(int(c not in given)).alias("open"),
                                            (F.col(c).isNull() if c in given else F.lit(True)).alias("none"),
                                            (F.col(c) if c in given else F.lit(None).cast("string")).alias("value"))
                                   for c in COLUMNS]) for given in SEGMENTS])
    scored = (cells.where("change <> 0").select("period", "change", F.explode(segments).alias("segment"))
              .groupBy("period", "segment").agg(F.sum("change").cast(MONEY).alias("change"),
                                                F.sum(F.abs("change")).cast(MONEY).alias("moved"))
              .where("change <> 0").withColumn("score", F.expr("double(change) * (double(change) / double(moved))")).checkpoint())
    # Scores as doubles leave the few segments that may be best.
    top = scored.groupBy("period").agg(F.max("score").alias("top"))
    near = scored.join(top, "period").where("score >= top * (1 - 1e-9)")
    given = F.expr("aggregate(segment, 0, (n, c) -> n + 1 - c.open)")
    return near.groupBy("period").agg(F.min(F.struct(
        order_of_score("change", "moved").alias("rank"), given.alias("given"), "segment")).alias("best")).select(
        "period", F.col("best.segment").alias("best"))


def change_drivers(cells: DataFrame, count: int = DRIVERS) -> DataFrame:
    """Each period's best segments in turn, ``count`` at most, and as driver 0
    all cells that no driver holds."""
    left, found = cells.checkpoint(), []
    inside = F.expr(" AND ".join(f"(best[{i}].open = 1 OR best[{i}].value <=> {c})" for i, c in enumerate(COLUMNS)))
    sums = [F.sum(c).cast(MONEY).alias(c) for c in ("before", "after", "change")]
    for driver in range(1, count + 1):
        best = best_segments(left)
        if best.isEmpty():
            break
        marked = left.join(best, "period", "left").withColumn(
            "hit", F.col("best").isNotNull() & F.coalesce(inside, F.lit(False))).checkpoint()
        found.append(marked.where("hit").groupBy("period", "best").agg(*sums).withColumn("driver", F.lit(driver)))
        left = marked.where("NOT hit").drop("best", "hit")
    zero = F.lit(0).cast(MONEY)
    rest = (cells.select("period").distinct().join(left.groupBy("period").agg(*sums), "period", "left")
            .select("period", F.lit(None).cast(best.schema["best"].dataType).alias("best"),
                    *[F.coalesce(c, zero).alias(c) for c in ("before", "after", "change")], F.lit(0).alias("driver")))
    for part in found:
        rest = rest.unionByName(part)
    names = F.array(*[F.lit(c) for c in COLUMNS])
    given = F.coalesce(F.filter(names, lambda c, i: F.col("best")[i]["open"] == 0), F.array().cast("array<string>"))
    return rest.select("period", "driver", given.alias("given_columns"),
                       *[F.col("best")[i]["value"].alias(c) for i, c in enumerate(COLUMNS)],
                       *[F.col(c).alias(f"amount_{c}") for c in ("before", "after", "change")])


@job
def sales_change_drivers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The few segments of country, brand, model and promotion that drove each
    quarter's change in sales, and what is left of the change."""
    checkpoint_root(spark)
    found = change_drivers(quarterly_cells(stored_orders(spark, landing_dir)).checkpoint())
    return found.select(F.expr("int(period div 4)").alias("year"), F.expr("concat('Q', period % 4 + 1)").alias("quarter"),
                        *[c for c in found.columns if c != "period"])
