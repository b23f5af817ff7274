"""Build small typed tables from a few hand-written rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from washlane.sources.schema import SCHEMAS

PLANS = [
    dict(plan_id=1, plan_name="Basic", price=Decimal(235000), max_visit_per_month=4, description="four washes"),
    dict(plan_id=2, plan_name="Plus", price=Decimal(455000), max_visit_per_month=8, description="eight washes"),
    dict(plan_id=3, plan_name="Deluxe", price=Decimal(665000), max_visit_per_month=12, description="twelve"),
    dict(plan_id=4, plan_name="Unlimited", price=Decimal(845000), max_visit_per_month=100, description="any"),
]


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """A DataFrame of ``table``'s declared schema; columns a row leaves out are NULL."""
    names = SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table])


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def customers(spark, *ids, **extra):
    return frame(spark, "wash_customer", [dict(customer_id=i, first_name=f"F{i}", last_name=f"L{i}", city_id=1,
                                               created_date=ts("2024-01-01 00:00:00"), **extra) for i in ids])
