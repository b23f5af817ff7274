"""Named jobs on deliveries, capacity, plans, accounts, visit history and customer extracts, of signature ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from washlane.operators import accounts, history, operations, privacy, segmentation
from washlane.plans.params import AS_OF, BACKTEST_MONTHS
from washlane.session import job_folder
from washlane.sources.tables import read_tables, table_path, write_table


def late_visit_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operations.late_visit_backlog(spark.read.parquet(table_path(tables_dir, "visit_delivery")))


def store_capacity_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operations.store_capacity_utilisation(read_tables(spark, tables_dir)["visit"],
                                                 spark.read.parquet(table_path(tables_dir, "store_bay")))


def plan_advice(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return operations.plan_advice(t["subscription"], t["service_plan"], t["visit"], AS_OF)


def recurring_revenue_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return operations.recurring_revenue_movements(t["subscription"], t["service_plan"])


def recognised_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return accounts.recognised_revenue(t["payment"], t["subscription"])


def double_billed_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return accounts.double_billed_days(t["subscription"], t["vehicle"], t["service_plan"])


def subscription_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounts.subscription_lifetimes(read_tables(spark, tables_dir)["subscription"], AS_OF)


def anonymised_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers without identities; ``washlane.pseudonym.secret`` in the session's settings makes extracts linkable."""
    t = read_tables(spark, tables_dir)
    return privacy.anonymised_customers(t["wash_customer"], t["city"], t["subscription"], AS_OF,
                                        secret=spark.conf.get("washlane.pseudonym.secret", None))


def store_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return accounts.store_settlement(t["payment"], t["subscription"], t["visit"])


def drift_label_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return segmentation.drift_label_backtest(t["subscription"], t["visit"], *BACKTEST_MONTHS)


def visit_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the wide visit table, a folder per month, and return it."""
    mart = history.visit_mart(read_tables(spark, tables_dir))
    path = table_path(job_folder(spark, "visit_mart"), "visit_mart")
    write_table(mart, "visit_mart", path)
    return spark.read.schema(mart.schema).parquet(path).select(*mart.columns)


def visit_rebooking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the visits with their bookings put right; returns what became of each booking."""
    t = read_tables(spark, tables_dir)
    repaired = history.rebooked_visits(t["visit"], t["subscription"])
    path = table_path(job_folder(spark, "visit_rebooking"), "visit")
    write_table(repaired, "visit", path)
    return spark.read.schema(repaired.schema).parquet(path).select("visit_id", "old_subscription_id", "subscription_id", "outcome")
