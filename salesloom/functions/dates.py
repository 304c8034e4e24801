"""Order dates arrive as text in three shapes: yyyy-MM-dd, dd-MM-yyyy and
dd/MM/yyyy, each with two-digit day and month.  Anything else, including
impossible dates such as 31-02-2023, is not a date."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# (shape of the text, Spark datetime pattern) for each accepted form.
DATE_FORMS = [
    ("^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    ("^[0-9]{2}-[0-9]{2}-[0-9]{4}$", "dd-MM-yyyy"),
    ("^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "dd/MM/yyyy"),
]


def order_day_sql(c: str) -> str:
    """SQL for the order date text as a DATE, NULL when not a real date."""
    cases = " ".join(f"WHEN {c} RLIKE '{shape}' THEN try_to_date({c}, '{pattern}')"
                     for shape, pattern in DATE_FORMS)
    return f"(CASE {cases} END)"


def order_day(c: str = "order_date") -> Column:
    return F.expr(order_day_sql(c))


def is_valid_order_date_sql(c: str) -> str:
    return f"({c} IS NULL OR {order_day_sql(c)} IS NOT NULL)"


def is_valid_order_date(c: str = "order_date") -> Column:
    """True when the text is NULL or a real date in an accepted form."""
    return F.expr(is_valid_order_date_sql(c))


def quarter_label(d: Column) -> Column:
    """'Q1' to 'Q4' for a date column."""
    return F.concat(F.lit("Q"), F.quarter(d).cast("string"))
