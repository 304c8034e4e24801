"""Column expressions shared by the jobs.  All are built-in Spark functions,
so they run inside whole-stage code generation."""

from salesloom.functions.amounts import (
    is_plain_number, is_plain_number_sql, number_or_null, number_or_null_sql, quantity_number,
    quantity_number_sql, to_usd, to_usd_sql,
)
from salesloom.functions.dates import (
    is_valid_order_date, is_valid_order_date_sql, order_day, order_day_sql, quarter_label,
)

__all__ = [
    "is_plain_number", "is_plain_number_sql", "number_or_null", "number_or_null_sql",
    "quantity_number", "quantity_number_sql", "to_usd", "to_usd_sql",
    "is_valid_order_date", "is_valid_order_date_sql", "order_day", "order_day_sql", "quarter_label",
    
]
