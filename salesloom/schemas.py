"""Table layouts of the pipeline, as Spark schemas and column lists."""

from pyspark.sql import types as T

STRING = T.StringType()

# The sixteen order fields of a landed India CSV file, in file order.
INDIA_FIELDS = [
    "order_id", "customer_name", "mobile_model", "quantity", "price_per_unit",
    "total_price", "promotion_code", "order_amount", "gst", "order_date",
    "payment_status", "shipping_status", "payment_method", "payment_provider",
    "mobile", "delivery_address",
]

# The keys of one order object in a France JSON file, in file order, and
# the raw column each one lands in.
FRANCE_KEYS = [
    ("Order ID", "order_id"),
    ("Customer Name", "customer_name"),
    ("Mobile Model", "mobile_model"),
    ("Quantity", "quantity"),
    ("Price per Unit", "price_per_unit"),
    ("Total Price", "total_price"),
    ("Promotion Code", "promotion_code"),
    ("Order Amount", "order_amount"),
    ("Tax", "tax"),
    ("Order Date", "order_date"),
    ("Payment Status", "payment_status"),
    ("Shipping Status", "shipping_status"),
    ("Payment Method", "payment_method"),
    ("Payment Provider", "payment_provider"),
    ("Phone", "contact_number"),
    ("Delivery Address", "delivery_address"),
]

# The sixteen order fields in the common raw layout.
RAW_FIELDS = [
    "order_id", "customer_name", "mobile_model", "quantity", "price_per_unit",
    "total_price", "promotion_code", "order_amount", "tax", "order_date",
    "payment_status", "shipping_status", "payment_method", "payment_provider",
    "contact_number", "delivery_address",
]
AMOUNT_FIELDS = ["price_per_unit", "total_price", "order_amount", "tax"]
NUMBER_FIELDS = ["quantity"] + AMOUNT_FIELDS

RAW_COLUMNS = ["feed"] + RAW_FIELDS + ["source_file", "insert_dts"]

FEED_INDIA_SCHEMA = T.StructType(
    [T.StructField(c, STRING) for c in INDIA_FIELDS]
    + [T.StructField("source_file", STRING), T.StructField("landed_at", T.TimestampType())]
)

MONEY = T.DecimalType(12, 2)
FEED_USA_SCHEMA = T.StructType([
    T.StructField("order_id", STRING),
    T.StructField("custome_name", STRING),
    T.StructField("customer_name", STRING),
    T.StructField("mobile_model", STRING),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price_per_unit", MONEY),
    T.StructField("total_price", MONEY),
    T.StructField("promotion_code", STRING),
    T.StructField("order_amount", MONEY),
    T.StructField("tax", MONEY),
    T.StructField("order_date", T.DateType()),
    T.StructField("payment_status", STRING),
    T.StructField("shipping_status", STRING),
    T.StructField("payment_method", STRING),
    T.StructField("payment_provider", STRING),
    T.StructField("phone", STRING),
    T.StructField("delivery_address", STRING),
    T.StructField("source_file", STRING),
    T.StructField("landed_at", T.TimestampType()),
])

FEED_FRANCE_SCHEMA = T.StructType([
    T.StructField("source_file", STRING),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", STRING),
])

LOAD_LOG_SCHEMA = T.StructType([
    T.StructField("source_file", STRING),
    T.StructField("feed", STRING),
    T.StructField("status", STRING),
    T.StructField("logged_at", T.TimestampType()),
])

USD = T.DecimalType(38, 6)
WHOLE = T.DecimalType(38, 0)

# The 23 columns of the global order table, in table order.
GLOBAL_COLUMNS = [
    "order_id", "customer_name", "mobile_brand", "mobile_model", "mobile_color",
    "mobile_ram", "mobile_memory", "quantity", "price_per_unit_usd", "promotion_code",
    "total_price_usd", "order_amount_usd", "tax", "order_date", "payment_status",
    "shipping_status", "payment_method", "payment_provider", "contact_number",
    "country", "delivery_address", "insert_dts", "unique_order_id",
]
CONFORMED_COLUMNS = [c for c in GLOBAL_COLUMNS if c != "insert_dts"]
CONFORMED_SCHEMA = T.StructType([
    T.StructField(c, USD if c.endswith("_usd") or c == "tax" else STRING) for c in CONFORMED_COLUMNS])
# Columns that decide which copy of an order survives deduplication.
SURVIVOR_ORDER = [c for c in GLOBAL_COLUMNS if c not in ("insert_dts", "unique_order_id")]

PRODUCT_ATTRS = ["mobile_brand", "mobile_model", "mobile_color", "mobile_ram", "mobile_memory"]
CUSTOMER_ATTRS = ["customer_name", "contact_number", "country"]
PAYMENT_ATTRS = ["payment_method", "payment_provider"]
PROMOTION_ATTRS = ["promotion_code"]

FACT_COLUMNS = [
    "unique_order_id", "order_date", "customer_key", "product_key", "payment_key",
    "promotion_key", "quantity", "price_per_unit", "total_price", "order_amount", "tax",
    "payment_status", "shipping_status", "delivery_address",
]
