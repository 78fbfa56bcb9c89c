"""Fixed schemas of the retail order lake.

The sales record is declared once here and every layer schema is derived
from it, so the Bronze, Silver and Gold tables, the catalog DDL and the
CSV export can never drift apart.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 20 fields of one sales record, in record order.
RECORD = T.StructType(
    [
        T.StructField("OrderID", T.StringType()),
        T.StructField("OrderDate", T.StringType()),
        T.StructField("CustomerID", T.StringType()),
        T.StructField("CustomerName", T.StringType()),
        T.StructField("ProductID", T.StringType()),
        T.StructField("ProductName", T.StringType()),
        T.StructField("Category", T.StringType()),
        T.StructField("Brand", T.StringType()),
        T.StructField("Quantity", T.IntegerType()),
        T.StructField("UnitPrice", T.DoubleType()),
        T.StructField("Discount", T.DoubleType()),
        T.StructField("Tax", T.DoubleType()),
        T.StructField("ShippingCost", T.DoubleType()),
        T.StructField("TotalAmount", T.DoubleType()),
        T.StructField("PaymentMethod", T.StringType()),
        T.StructField("OrderStatus", T.StringType()),
        T.StructField("City", T.StringType()),
        T.StructField("State", T.StringType()),
        T.StructField("Country", T.StringType()),
        T.StructField("SellerID", T.StringType()),
    ]
)
RECORD_FIELDS: list[str] = RECORD.fieldNames()

QUANTITY_FIELD = "Quantity"
# The money fields, in record order; they are also the order in which a
# failed conversion is reported.
AMOUNT_FIELDS: list[str] = ["UnitPrice", "Discount", "Tax", "ShippingCost", "TotalAmount"]
TYPED_FIELDS: list[str] = [QUANTITY_FIELD, *AMOUNT_FIELDS]

# Columns the order export carries that no record uses.
CSV_EXTRA_FIELDS: list[str] = [
    "ShipmentProvider",
    "DeliveryDate",
    "FeedbackScore",
    "CustomerEmail",
    "PhoneNumber",
]
CSV_FIELDS: list[str] = RECORD_FIELDS + CSV_EXTRA_FIELDS

# The broker's message envelope (the Kafka source schema). The file transport
# stores exactly these columns as Parquet.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
MESSAGE_ID: list[str] = ["topic", "partition", "offset"]

_BROKER_FIELDS = [
    T.StructField("kafka_timestamp", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
]

BRONZE = T.StructType(
    _BROKER_FIELDS
    + list(RECORD.fields)
    + [T.StructField("ingestion_timestamp", T.TimestampType())]
)


def _with_date(fields: list[T.StructField]) -> list[T.StructField]:
    return [
        T.StructField("OrderDate", T.DateType()) if f.name == "OrderDate" else f
        for f in fields
    ]


SILVER = T.StructType(
    _with_date(list(BRONZE.fields))
    + [
        T.StructField("Year", T.IntegerType()),
        T.StructField("Month", T.IntegerType()),
        T.StructField("Quarter", T.IntegerType()),
        T.StructField("DayOfWeek", T.IntegerType()),
        T.StructField("Revenue", T.DoubleType()),
        T.StructField("DiscountAmount", T.DoubleType()),
        T.StructField("NetRevenue", T.DoubleType()),
        T.StructField("processing_timestamp", T.TimestampType()),
    ]
)
SILVER_PARTITIONS: list[str] = ["Year", "Month"]

DIMENSIONS: list[str] = ["Category", "Country", "PaymentMethod"]

GOLD = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("Category", T.StringType()),
        T.StructField("Country", T.StringType()),
        T.StructField("PaymentMethod", T.StringType()),
        T.StructField("TotalOrders", T.LongType()),
        T.StructField("TotalQuantity", T.LongType()),
        T.StructField("TotalRevenue", T.DoubleType()),
        T.StructField("TotalNetRevenue", T.DoubleType()),
        T.StructField("AvgOrderValue", T.DoubleType()),
        T.StructField("UniqueCustomers", T.LongType()),
    ]
)

# Gold column -> snake_case name used by the reporting view.
GOLD_VIEW_NAMES: dict[str, str] = {
    "Category": "category",
    "Country": "country",
    "PaymentMethod": "payment_method",
    "TotalOrders": "total_orders",
    "TotalQuantity": "total_quantity",
    "TotalRevenue": "total_revenue",
    "TotalNetRevenue": "total_net_revenue",
    "AvgOrderValue": "avg_order_value",
    "UniqueCustomers": "unique_customers",
}
GOLD_VIEW_COLUMNS: list[str] = [GOLD_VIEW_NAMES.get(n, n) for n in GOLD.fieldNames()]
VIEW_DIMENSIONS: list[str] = ["category", "country", "payment_method"]


def ddl_columns(schema: T.StructType) -> str:
    """Column list for CREATE TABLE, generated from a schema."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
