"""Number handling for order amounts.

Landed amounts are text.  A value is a number when, after trimming spaces,
it is an optional sign, ASCII digits and at most one decimal point with a
digit on at least one side.  Conversion to dollars rounds the local amount
to whole units first (half away from zero) and then divides by the
currency's units per dollar, rounding the quotient half up to six decimals,
all in exact decimal arithmetic so sums do not depend on partitioning.

Each helper has a ``*_sql`` form giving Spark SQL text over a column name,
so a whole row of expressions is handed to Spark in one call.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A closing ``$`` also matches before a last line break, so the pattern rules
# out any other character behind the number.
PLAIN_NUMBER = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)(?![^0-9.])$"


def is_plain_number_sql(c: str) -> str:
    return f"(trim({c}) RLIKE '{PLAIN_NUMBER}')"


def number_or_null_sql(c: str, scale: int = 6) -> str:
    return f"(CASE WHEN {is_plain_number_sql(c)} THEN try_cast(trim({c}) AS decimal(38,{scale})) END)"


def to_usd_sql(c: str, units_per_dollar: str | None) -> str:
    """Amount text to US dollars as decimal(38,6).

    With ``units_per_dollar`` None the amount is already in dollars and is
    read as is; otherwise it is rounded to whole local units and divided by
    the rate, an exact decimal literal, so the quotient stays decimal."""
    if units_per_dollar is None:
        return f"CAST({number_or_null_sql(c, 6)} AS decimal(38,6))"
    whole = f"(CASE WHEN {is_plain_number_sql(c)} THEN try_cast(trim({c}) AS decimal(38,0)) END)"
    return f"CAST({whole} / {units_per_dollar}BD AS decimal(38,6))"


def quantity_number_sql(c: str) -> str:
    return f"try_cast(trim({c}) AS double)"


def is_plain_number(c: str) -> Column:
    """True when the text is a plain decimal number (spaces trimmed)."""
    return F.expr(is_plain_number_sql(c))


def number_or_null(c: str, scale: int = 6) -> Column:
    """Exact decimal value of a plain-number text, NULL otherwise."""
    return F.expr(number_or_null_sql(c, scale))


def to_usd(c: str, units_per_dollar: str | None) -> Column:
    return F.expr(to_usd_sql(c, units_per_dollar))


def quantity_number(c: str) -> Column:
    """The quantity text read as a number (spaces trimmed), as a double."""
    return F.expr(quantity_number_sql(c))
