"""salesloom: a Spark-native sales order pipeline.

Landed order files from India (CSV), the USA (Parquet) and France (JSON)
are loaded into raw tables, validated, conformed to one US-dollar layout,
deduplicated into a global order table, and published as a star schema
and a set of marts and reports.  Every step is a DataFrame transformation
that Spark plans and distributes; nothing is collected to the driver.
"""

__all__ = ["schemas", "session"]
