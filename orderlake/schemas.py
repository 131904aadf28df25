"""Table schemas and business constants for the shop's data."""

from collections.abc import Iterable

from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

# Columns of each daily file, in source system order.
SOURCE_COLUMNS = {
    "orders": (
        "order_id",
        "customer_id",
        "product_id",
        "quantity",
        "unit_price",
        "order_ts",
        "status",
    ),
    "customers": ("customer_id", "customer_name", "email", "city", "signup_date"),
    "products": ("product_id", "product_name", "category", "unit_price"),
}
SOURCE_TABLES = tuple(SOURCE_COLUMNS)
ORDER_COLUMNS = SOURCE_COLUMNS["orders"]
# The default pipeline does not read these columns, so source files may omit them.
OPTIONAL_COLUMNS = {"customers": ("signup_date",), "products": ("unit_price",)}
ID_COLUMN = {table: columns[0] for table, columns in SOURCE_COLUMNS.items()}

SHOP, TRADE_DESK = "shop", "trade_desk"
# Target Bronze table for each order feed.
ORDER_FEEDS = {SHOP: "orders", TRADE_DESK: "trade_desk_orders"}
TRADE_DESK_EXTRA_COLUMNS = ("channel", "gift_note", "coupon_code")
TRADE_DESK_COLUMNS = (*ORDER_COLUMNS, *TRADE_DESK_EXTRA_COLUMNS)

CLEAN_ORDER_SCHEMA = (
    "batch_date date, order_id string, customer_id string, product_id string, quantity double, "
    "unit_price double, order_ts timestamp_ntz, status string, order_date string, line_total double"
)

# Attributes that each dimension adds to the order fact table.
FACT_ATTRIBUTES = {
    "customers": ("customer_name", "city"),
    "products": ("product_name", "category"),
}
DIMENSIONS = tuple(FACT_ATTRIBUTES)

FACT_TABLE = "fact_orders"
DIMENSION_TABLES = {"customers": "dim_customers", "products": "dim_products"}
SILVER_TABLES = (*DIMENSION_TABLES.values(), FACT_TABLE)

COMPLETED = "COMPLETED"
CANCELLED = "CANCELLED"
UNKNOWN = "UNKNOWN"


def string_schema(columns: Iterable[str]) -> StructType:
    """Return a schema in which every column is a nullable string."""
    return StructType([StructField(name, StringType()) for name in columns])


def raw_schema(table: str) -> StructType:
    """Return the raw table schema: row position in the file, batch date, then the source columns."""
    metadata_fields = [
        StructField("row_seq", LongType()),
        StructField("batch_date", DateType()),
    ]
    return StructType(metadata_fields + string_schema(SOURCE_COLUMNS[table]).fields)


def fact_schema(dimensions: Iterable[str] = DIMENSIONS) -> str:
    """Return the fact table's DDL schema: the cleaned order columns, then the given dimensions' attributes."""
    attributes = [
        f"{name} string"
        for dimension in dimensions
        for name in FACT_ATTRIBUTES[dimension]
    ]
    return ", ".join([CLEAN_ORDER_SCHEMA, *attributes])
