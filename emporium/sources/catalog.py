"""The nine marketplace tables: columns, keys, required columns and links.

This is data, not code: the loads, the audits and the warehouse build all read
their rules from here, so a rule is stated once.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, field, replace

from pyspark.sql import types as T

ID = T.StringType()
TEXT = T.StringType()
INT = T.IntegerType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)
COORD = T.DecimalType(15, 10)


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...] = ()
    # Required columns besides the key columns.
    required: tuple[str, ...] = ()
    # Columns where empty text ('' exactly) is stored as NULL.
    blank_to_null: tuple[str, ...] = ()
    # Review dates arrive as text and are converted during the load.
    raw_types: dict[str, T.DataType] = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required_columns(self) -> list[str]:
        out = list(self.key)
        out += [c for c in self.required if c not in out]
        return out

    def narrowed(self, wanted: Collection[str]) -> TableSpec:
        """This table with only the wanted columns and those that decide which rows a load keeps."""
        kept = {*wanted, *self.required_columns, *(c for c in self.raw_types if c == "review_creation_date")}
        return replace(
            self,
            columns=tuple(c for c in self.columns if c.name in kept),
            blank_to_null=tuple(c for c in self.blank_to_null if c in kept),
        )

    def schema(self) -> T.StructType:
        fields = []
        for c in self.columns:
            meta = {"max_length": c.max_length} if c.max_length else {}
            fields.append(T.StructField(c.name, c.dtype, True, meta))
        return T.StructType(fields)

    def raw_schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c.name, self.raw_types.get(c.name, c.dtype), True) for c in self.columns]
        )


SHOPPERS = TableSpec(
    "shoppers",
    (
        Column("customer_id", ID, 50),
        Column("customer_unique_id", ID, 50),
        Column("customer_zip_code_prefix", TEXT, 10),
        Column("customer_city", TEXT, 100),
        Column("customer_state", TEXT, 5),
    ),
    key=("customer_id",),
    required=("customer_unique_id", "customer_zip_code_prefix"),
    blank_to_null=("customer_city", "customer_state"),
)

MERCHANTS = TableSpec(
    "merchants",
    (
        Column("seller_id", ID, 50),
        Column("seller_zip_code_prefix", TEXT, 10),
        Column("seller_city", TEXT, 100),
        Column("seller_state", TEXT, 5),
    ),
    key=("seller_id",),
    required=("seller_zip_code_prefix",),
    blank_to_null=("seller_city", "seller_state"),
)

GEO_POINTS = TableSpec(
    "geo_points",
    (
        Column("geolocation_zip_code_prefix", TEXT, 10),
        Column("geolocation_lat", COORD),
        Column("geolocation_lng", COORD),
        Column("geolocation_city", TEXT, 100),
        Column("geolocation_state", TEXT, 5),
    ),
    required=("geolocation_zip_code_prefix",),
    blank_to_null=("geolocation_city", "geolocation_state"),
)

PRODUCTS = TableSpec(
    "products",
    (
        Column("product_id", ID, 50),
        Column("product_category_name", TEXT, 100),
        Column("product_name_lenght", INT),
        Column("product_description_lenght", INT),
        Column("product_photos_qty", INT),
        Column("product_weight_g", INT),
        Column("product_length_cm", INT),
        Column("product_height_cm", INT),
        Column("product_width_cm", INT),
    ),
    key=("product_id",),
    blank_to_null=("product_category_name",),
)

CATEGORY_TRANSLATION = TableSpec(
    "category_translation",
    (
        Column("product_category_name", TEXT, 100),
        Column("product_category_name_english", TEXT, 100),
    ),
    key=("product_category_name",),
    blank_to_null=("product_category_name_english",),
)

PURCHASE_ORDERS = TableSpec(
    "purchase_orders",
    (
        Column("order_id", ID, 50),
        Column("customer_id", ID, 50),
        Column("order_status", TEXT, 20),
        Column("order_purchase_timestamp", TS),
        Column("order_approved_at", TS),
        Column("order_delivered_carrier_date", TS),
        Column("order_delivered_customer_date", TS),
        Column("order_estimated_delivery_date", TS),
    ),
    key=("order_id",),
    required=("customer_id",),
    blank_to_null=("order_status",),
)

PURCHASE_LINES = TableSpec(
    "purchase_lines",
    (
        Column("order_id", ID, 50),
        Column("order_item_id", INT),
        Column("product_id", ID, 50),
        Column("seller_id", ID, 50),
        Column("shipping_limit_date", TS),
        Column("price", MONEY),
        Column("freight_value", MONEY),
    ),
    key=("order_id", "order_item_id"),
    required=("product_id", "seller_id"),
)

PAYMENTS = TableSpec(
    "payments",
    (
        Column("order_id", ID, 50),
        Column("payment_sequential", INT),
        Column("payment_type", TEXT, 50),
        Column("payment_installments", INT),
        Column("payment_value", MONEY),
    ),
    key=("order_id", "payment_sequential"),
    blank_to_null=("payment_type",),
)

REVIEWS = TableSpec(
    "reviews",
    (
        Column("review_id", ID, 50),
        Column("order_id", ID, 50),
        Column("review_score", INT),
        Column("review_comment_title", TEXT, 255),
        Column("review_comment_message", TEXT),
        Column("review_creation_date", TS),
        Column("review_answer_timestamp", TS),
    ),
    key=("review_id", "order_id"),
    blank_to_null=("review_comment_title", "review_comment_message"),
    raw_types={"review_creation_date": TEXT, "review_answer_timestamp": TEXT},
)

TABLES: dict[str, TableSpec] = {
    t.name: t
    for t in (
        SHOPPERS,
        MERCHANTS,
        GEO_POINTS,
        PRODUCTS,
        CATEGORY_TRANSLATION,
        PURCHASE_ORDERS,
        PURCHASE_LINES,
        PAYMENTS,
        REVIEWS,
    )
}

KEYED_TABLES = [t for t in TABLES.values() if t.key]


@dataclass(frozen=True)
class Link:
    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


# The seven links between loaded tables; the last one is checked after the
# category lookup has been completed.
LINKS: tuple[Link, ...] = (
    Link("purchase_orders", "customer_id", "shoppers", "customer_id"),
    Link("purchase_lines", "order_id", "purchase_orders", "order_id"),
    Link("purchase_lines", "product_id", "products", "product_id"),
    Link("purchase_lines", "seller_id", "merchants", "seller_id"),
    Link("payments", "order_id", "purchase_orders", "order_id"),
    Link("reviews", "order_id", "purchase_orders", "order_id"),
    Link("products", "product_category_name", "category_translation", "product_category_name"),
)
