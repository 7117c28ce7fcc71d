"""Declared star schema of the parts distributor: types, keys, widths and links.

Every loader and constraint check works against these declarations.  Raw
files may carry other physical types; ``sources.read_star`` reads them with
these schemas and the constraint checks report what does not fit.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
FRACTION = T.DecimalType(4, 2)

DIM_STORES = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("channel", T.StringType()),
])

DIM_PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("unit_cost", MONEY),
    T.StructField("unit_price", MONEY),
    T.StructField("reorder_level", T.IntegerType()),
])

DIM_CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("account_status", T.StringType()),
    T.StructField("credit_limit", MONEY),
    T.StructField("email", T.StringType()),
])

DIM_DATES = T.StructType([
    T.StructField("date_id", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("day_of_week", T.StringType()),
])

FACT_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", MONEY),
    T.StructField("discount_pct", FRACTION),
    T.StructField("total_amount", MONEY),
])

FACT_INVENTORY = T.StructType([
    T.StructField("inventory_id", T.LongType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity_on_hand", T.IntegerType()),
    T.StructField("quantity_on_order", T.IntegerType()),
])

# Dimensions first: loads replace them before the facts that point at them.
TABLES: dict[str, T.StructType] = {
    "dim_stores": DIM_STORES,
    "dim_products": DIM_PRODUCTS,
    "dim_customers": DIM_CUSTOMERS,
    "dim_dates": DIM_DATES,
    "fact_orders": FACT_ORDERS,
    "fact_inventory": FACT_INVENTORY,
}

DIMENSIONS = ("dim_stores", "dim_products", "dim_customers", "dim_dates")
FACTS = ("fact_orders", "fact_inventory")

# The primary key of every table is its first column.
PRIMARY_KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in TABLES.items()}

# Declared foreign keys as (child table, child column, parent table, parent column).
# fact_orders.product_id and fact_inventory.snapshot_date deliberately have none.
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("fact_orders", "order_date", "dim_dates", "date_id"),
    ("fact_orders", "store_id", "dim_stores", "store_id"),
    ("fact_orders", "customer_id", "dim_customers", "customer_id"),
    ("fact_inventory", "store_id", "dim_stores", "store_id"),
    ("fact_inventory", "product_id", "dim_products", "product_id"),
)

# Declared text widths in characters, per (table, column).
TEXT_WIDTHS: dict[tuple[str, str], int] = {
    ("dim_stores", "store_name"): 100,
    ("dim_stores", "brand"): 50,
    ("dim_stores", "region"): 50,
    ("dim_stores", "channel"): 30,
    ("dim_products", "product_name"): 200,
    ("dim_products", "category"): 50,
    ("dim_customers", "customer_name"): 200,
    ("dim_customers", "channel"): 50,
    ("dim_customers", "region"): 50,
    ("dim_customers", "email"): 200,
    ("dim_dates", "month_name"): 20,
    ("dim_dates", "day_of_week"): 20,
}

# The account-status domain of dim_customers (an ENUM in the declared DDL).
ACCOUNT_STATUSES = ("Active", "Inactive", "OnHold")
ENUMS: dict[tuple[str, str], tuple[str, ...]] = {
    ("dim_customers", "account_status"): ACCOUNT_STATUSES,
}

# Columns that group the sales reports.
REGION_GROUP = ("region", "channel", "brand", "year", "month_name")
CATEGORY_GROUP = ("region", "category")
CUSTOMER_GROUP = (
    "customer_id", "customer_name", "channel", "region", "credit_limit", "account_status",
)
DUPLICATE_KEY = ("order_date", "store_id", "product_id", "customer_id", "quantity", "total_amount")
