"""Declared schemas of the twelve tables and their integrity rules, as data.

Tables are listed parents first. The first column of every table is its
primary key. Parquet enforces none of the rules below; the audit jobs in
``washlane.operators.integrity`` check them over whole tables.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, SH = T.LongType(), T.IntegerType(), T.StringType(), T.ShortType()
D, TS = T.DateType(), T.TimestampNTZType()
MONEY = T.DecimalType(19, 0)


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "province": _struct(("province_id", L), ("province_name", S)),
    "city": _struct(("city_id", L), ("province_id", L), ("city_name", S)),
    "wash_customer": _struct(
        ("customer_id", L), ("first_name", S), ("last_name", S), ("city_id", L), ("address", S),
        ("gender", S), ("date_of_birth", D), ("phone_number", S), ("email", S), ("password", S),
        ("picture_url", S), ("created_date", TS), ("last_update", TS)),
    "vehicle_brand": _struct(("vehicle_brand_id", L), ("vehicle_brand_name", S)),
    "vehicle_type": _struct(("vehicle_type_id", L), ("vehicle_brand_id", L), ("vehicle_type", S)),
    "vehicle": _struct(("vehicle_id", L), ("customer_id", L), ("vehicle_type_id", L),
                       ("license_plate", S), ("color", S)),
    "store": _struct(("store_id", L), ("city_id", L), ("address", S)),
    "service_plan": _struct(("plan_id", L), ("plan_name", S), ("price", MONEY),
                            ("max_visit_per_month", I), ("description", S)),
    "payment_method": _struct(("payment_method_id", L), ("payment_method", S)),
    "payment": _struct(("payment_id", L), ("customer_id", L), ("payment_method_id", L),
                       ("amount", MONEY), ("payment_date", TS)),
    "subscription": _struct(
        ("subscription_id", L), ("customer_id", L), ("vehicle_id", L), ("plan_id", L),
        ("payment_id", L), ("store_id", L), ("start_date", D), ("end_date", D), ("is_active", SH)),
    "visit": _struct(("visit_id", L), ("subscription_id", L), ("vehicle_id", L), ("store_id", L),
                     ("visit_date", TS), ("notes", S), ("rating", I), ("feedback", S)),
}

TABLES: tuple[str, ...] = tuple(SCHEMAS)


def primary_key(table: str) -> str:
    """The key column of ``table``: always its first column."""
    return SCHEMAS[table].fieldNames()[0]


# Required (NOT NULL) non-key columns, per table, in declaration order.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "province": ("province_name",),
    "city": ("city_name",),
    "wash_customer": ("address", "gender", "date_of_birth", "phone_number", "email", "password",
                      "picture_url", "created_date"),
    "vehicle_brand": ("vehicle_brand_name",),
    "vehicle": ("license_plate", "color"),
    "store": ("address",),
    "service_plan": ("max_visit_per_month", "description"),
    "payment_method": ("payment_method",),
    "subscription": ("start_date", "end_date", "is_active"),
    "visit": ("visit_date", "rating", "feedback"),
}

# Declared text lengths in characters (VARCHAR(n) / CHAR(n)).
MAX_LENGTH: dict[str, dict[str, int]] = {
    "province": {"province_name": 50},
    "city": {"city_name": 50},
    "wash_customer": {"first_name": 50, "last_name": 50, "address": 255, "gender": 1,
                      "phone_number": 20, "email": 50, "password": 50, "picture_url": 100},
    "vehicle_brand": {"vehicle_brand_name": 50},
    "vehicle_type": {"vehicle_type": 50},
    "vehicle": {"license_plate": 10, "color": 20},
    "store": {"address": 255},
    "service_plan": {"plan_name": 50, "description": 255},
    "payment_method": {"payment_method": 50},
    "visit": {"notes": 255, "feedback": 255},
}

# Foreign keys: (child table, child column, parent table, parent key).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("city", "province_id", "province", "province_id"),
    ("wash_customer", "city_id", "city", "city_id"),
    ("vehicle_type", "vehicle_brand_id", "vehicle_brand", "vehicle_brand_id"),
    ("vehicle", "customer_id", "wash_customer", "customer_id"),
    ("vehicle", "vehicle_type_id", "vehicle_type", "vehicle_type_id"),
    ("store", "city_id", "city", "city_id"),
    ("payment", "customer_id", "wash_customer", "customer_id"),
    ("payment", "payment_method_id", "payment_method", "payment_method_id"),
    ("subscription", "customer_id", "wash_customer", "customer_id"),
    ("subscription", "vehicle_id", "vehicle", "vehicle_id"),
    ("subscription", "plan_id", "service_plan", "plan_id"),
    ("subscription", "payment_id", "payment", "payment_id"),
    ("subscription", "store_id", "store", "store_id"),
    ("visit", "subscription_id", "subscription", "subscription_id"),
    ("visit", "vehicle_id", "vehicle", "vehicle_id"),
    ("visit", "store_id", "store", "store_id"),
)

# Allowed monthly visit caps of a plan (100 stands for unlimited).
ALLOWED_CAPS = (4, 8, 12, 100)

# File layout that stands in for the secondary indexes: partition column
# derived from a date (month of that date) and the sort order within files.
LAYOUT: dict[str, dict] = {
    "vehicle": {"sort": ("customer_id",)},
    "payment": {"month_of": "payment_date", "sort": ("customer_id", "payment_date")},
    "subscription": {"month_of": "start_date", "sort": ("customer_id", "vehicle_id")},
    "visit": {"month_of": "visit_date", "sort": ("vehicle_id", "subscription_id")},
    "visit_mart": {"month_of": "visit_date", "sort": ("store_id", "vehicle_id")},
}

# Name of the partition column added by the layout.
MONTH_PARTITION = "part_month"
