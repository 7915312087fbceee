"""Table specifications of the shop's source database.

A ``TableSpec`` names a keyed table, its key column and its typed columns.
Operators are driven by specs, so the same code handles every table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    """A keyed source table: name, primary key and typed columns."""

    name: str
    key: str
    schema: T.StructType

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def timestamp_columns(self) -> list[str]:
        return [f.name for f in self.schema.fields if isinstance(f.dataType, T.TimestampNTZType)]

    @property
    def wire_schema(self) -> T.StructType:
        """Schema of a row image on the wire: timestamps are epoch microseconds."""
        return T.StructType(
            [
                T.StructField(f.name, T.LongType() if isinstance(f.dataType, T.TimestampNTZType) else f.dataType)
                for f in self.schema.fields
            ]
        )

    @property
    def topic(self) -> str:
        return f"shop.public.{self.name}"


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_LONG, _STR, _DBL, _TS = T.LongType(), T.StringType(), T.DoubleType(), T.TimestampNTZType()

USERS = TableSpec(
    "users",
    "user_id",
    _schema(("user_id", _LONG), ("email", _STR), ("full_name", _STR), ("signup_at", _TS), ("updated_at", _TS)),
)
PRODUCTS = TableSpec(
    "products",
    "product_id",
    _schema(
        ("product_id", _LONG),
        ("sku", _STR),
        ("name", _STR),
        ("category", _STR),
        ("price", _DBL),
        ("created_at", _TS),
        ("updated_at", _TS),
    ),
)
INVENTORY = TableSpec(
    "inventory",
    "product_id",
    _schema(("product_id", _LONG), ("quantity", _LONG), ("updated_at", _TS)),
)
ORDERS = TableSpec(
    "orders",
    "order_id",
    _schema(
        ("order_id", _LONG),
        ("user_id", _LONG),
        ("status", _STR),
        ("total_amount", _DBL),
        ("created_at", _TS),
        ("updated_at", _TS),
    ),
)
ORDER_ITEMS = TableSpec(
    "order_items",
    "order_item_id",
    _schema(
        ("order_item_id", _LONG),
        ("order_id", _LONG),
        ("product_id", _LONG),
        ("quantity", _LONG),
        ("unit_price", _DBL),
        ("created_at", _TS),
    ),
)

# The five shop tables in load order; the order also ranks tables in the
# shared arrival sequence.
SHOP_TABLES: tuple[TableSpec, ...] = (USERS, PRODUCTS, INVENTORY, ORDERS, ORDER_ITEMS)
TABLE_NAMES: tuple[str, ...] = tuple(s.name for s in SHOP_TABLES)

# Lifecycle of an order; CANCELLED is the other terminal state.
ORDER_STATUSES: tuple[str, ...] = ("CREATED", "PAID", "SHIPPED", "DELIVERED", "CANCELLED")
ORDER_STEPS: dict[str, str] = {"CREATED": "PAID", "PAID": "SHIPPED", "SHIPPED": "DELIVERED"}

# Metadata columns every raw change log carries after the row columns.
META_SCHEMA = _schema(("__op", _STR), ("__ts_ms", _LONG), ("__seq", _LONG), ("__deleted", T.BooleanType()))


def spec_for(name: str) -> TableSpec:
    for spec in SHOP_TABLES:
        if spec.name == name:
            return spec
    raise KeyError(f"unknown shop table: {name}")


def raw_log_schema(spec: TableSpec) -> T.StructType:
    return T.StructType(list(spec.schema.fields) + list(META_SCHEMA.fields))
