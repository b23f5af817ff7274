"""Named visit-analytics and data-quality jobs of signature ``(spark, tables_dir)``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from washlane.operators import quality, visits
from washlane.plans.params import AS_OF
from washlane.sources.tables import read_tables

# Calendar span of the activity the monthly-activity report covers.
ACTIVITY_FIRST_MONTH = dt.date(2024, 1, 1)
ACTIVITY_LAST_MONTH = dt.date(2025, 7, 1)


def visit_gap_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.visit_gap_stats(read_tables(spark, tables_dir)["visit"])


def store_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.store_rating_trend(read_tables(spark, tables_dir)["visit"])


def monthly_visit_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.monthly_visit_streaks(read_tables(spark, tables_dir)["visit"])


def store_home_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return visits.store_home_affinity(t["visit"], t["subscription"])


def store_monthly_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.store_monthly_performance(read_tables(spark, tables_dir)["visit"])


def store_hourly_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.store_hourly_load(read_tables(spark, tables_dir)["visit"])


def feedback_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.feedback_summary(read_tables(spark, tables_dir)["visit"])


def monthly_active_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return visits.monthly_active_vehicles(spark, t["subscription"], t["visit"],
                                          ACTIVITY_FIRST_MONTH, ACTIVITY_LAST_MONTH)


def customer_360(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return visits.customer_360(t["wash_customer"], t["vehicle"], t["subscription"], t["payment"], t["visit"])


def subscription_owner_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return quality.subscription_owner_mismatch(t["subscription"], t["vehicle"])


def stale_active_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.stale_active_flags(read_tables(spark, tables_dir)["subscription"], AS_OF)


def visit_path_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return quality.visit_path_conflicts(t["visit"], t["subscription"])


def visits_outside_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return quality.visits_outside_period(t["visit"], t["subscription"])


def plate_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.plate_conflicts(read_tables(spark, tables_dir)["vehicle"])


def duplicate_contact_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_contact_identities(read_tables(spark, tables_dir)["wash_customer"])
