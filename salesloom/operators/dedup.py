"""Keep one row per key.

The survivor is the first row in a total order over the other columns, so
the result never depends on partitioning or on which copy a task happens
to see first.

``keep_first_ascending`` covers the common case of an ascending order with
NULLs last.  It is an aggregation: ``min`` over a struct of (is-NULL flag,
value) pairs, which orders field by field exactly as the sort would.  Spark
computes it with a partial aggregate on each task before the shuffle on the
key, so exact and near copies of a hot key collapse map-side, and rows are
only ever sorted by the key, not by the whole survivor order.

``keep_first`` takes any sort items (descending ones included) and plans
a shuffle on the key and a window with a group limit of one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: list[str], order: list[str], rank_col: str = "_rank") -> DataFrame:
    """One row per ``keys``: the first by ``order``, a list of SQL sort
    items (a bare column name sorts ascending, NULLs last)."""
    items = [o if " " in o.strip() else f"{o} ASC NULLS LAST" for o in order]
    rank = F.expr(f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(items)})")
    return df.withColumn(rank_col, rank).where(F.col(rank_col) == 1).drop(rank_col)


def ascending_row(columns: list[str]) -> str:
    """SQL for a struct of the columns whose least value is the first row
    by them, ascending with NULLs last."""
    return f"struct({', '.join(f'{c} IS NULL AS no_{c}, {c} AS {c}' for c in columns)})"


def keep_first_ascending(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys``: the first by the ``order`` columns, ascending
    with NULLs last; any other columns break remaining ties the same way."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    first = df.groupBy(*keys).agg(F.expr(f"min({ascending_row([*order, *rest])})").alias("_first"))
    return first.selectExpr(*[c if c in keys else f"_first.{c} AS {c}" for c in df.columns])
