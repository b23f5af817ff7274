"""Named report jobs: each reads a folder of tables and returns the report.

Every job has the signature ``job(spark, tables_dir) -> DataFrame`` and fixes
the reporting parameters in ``washlane.plans.params``. Tables are read lazily
with their declared schemas, so only the columns a report needs are scanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from washlane.operators import behavior, revenue, segmentation
from washlane.plans.params import AS_OF, CAP_OVERRIDES, REPORT_MONTH
from washlane.sources.tables import read_tables


def _t(spark: SparkSession, tables_dir: str):
    return read_tables(spark, tables_dir)


# --- customer behaviour -----------------------------------------------------

def subscription_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return behavior.subscription_status_counts(t["wash_customer"], t["subscription"])


def subscription_status_counts_by_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return behavior.subscription_status_counts_by_vehicle(t["wash_customer"], t["subscription"])


def new_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behavior.new_subscribers(_t(spark, tables_dir)["subscription"], REPORT_MONTH, key="customer_id")


def new_vehicle_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behavior.new_subscribers(_t(spark, tables_dir)["subscription"], REPORT_MONTH, key="vehicle_id")


def dormant_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return behavior.dormant_customers(t["wash_customer"], t["vehicle"], t["subscription"], t["visit"], AS_OF)


def multi_vehicle_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return behavior.multi_vehicle_subscriptions(t["wash_customer"], t["vehicle"], t["subscription"])


def churn_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return behavior.churn_risk(t["subscription"], t["visit"], AS_OF)


def engagement_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return behavior.engagement_scores(t["wash_customer"], t["subscription"], t["service_plan"], t["visit"],
                                      AS_OF, CAP_OVERRIDES)


def top_engaged_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    scores = behavior.engagement_scores(t["wash_customer"], t["subscription"], t["service_plan"], t["visit"],
                                        AS_OF, CAP_OVERRIDES)
    return behavior.top_engaged_by_city(scores, t["wash_customer"], t["city"], n=3)


# --- revenue -------------------------------------------------------------------

def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.monthly_revenue(_t(spark, tables_dir)["payment"], AS_OF)


def top_cities_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return revenue.top_cities_by_revenue(t["payment"], t["wash_customer"], t["city"], AS_OF)


def revenue_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.revenue_growth(_t(spark, tables_dir)["payment"], AS_OF)


def revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.revenue_forecast(_t(spark, tables_dir)["payment"], AS_OF)


def revenue_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.revenue_per_customer(_t(spark, tables_dir)["payment"], AS_OF)


def revenue_by_method_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return revenue.revenue_by_method_month(t["payment"], t["payment_method"])


def early_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return revenue.early_payments(t["payment"], t["subscription"], t["payment_method"])


def revenue_rollup_by_geography(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return revenue.revenue_rollup_by_geography(t["payment"], t["wash_customer"], t["city"], t["province"], AS_OF)


def customer_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return revenue.customer_lifetime_value(t["payment"], t["wash_customer"])


def payment_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return revenue.payment_reconciliation(t["payment"], t["subscription"], t["service_plan"])


# --- segmentation and life cycle ---------------------------------------------

def plan_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return segmentation.plan_mix(t["subscription"], t["service_plan"])


def visit_frequency_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return segmentation.visit_frequency_segments(t["wash_customer"], t["subscription"], t["service_plan"],
                                                 t["visit"], cap_overrides=CAP_OVERRIDES)


def multi_vehicle_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return segmentation.multi_vehicle_visits(t["vehicle"], t["visit"], AS_OF)


def behavior_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return segmentation.behavior_drift(t["subscription"], t["vehicle"], t["visit"], AS_OF)


def plan_downgrades(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return segmentation.plan_downgrades(t["wash_customer"], t["subscription"], t["service_plan"], AS_OF)


def plan_upgrades(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return segmentation.plan_upgrades(t["wash_customer"], t["subscription"], t["service_plan"], AS_OF)


def fleet_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return segmentation.fleet_accounts(t["wash_customer"], t["vehicle"], t["subscription"], t["service_plan"],
                                       t["payment"], t["visit"])


def plan_transition_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segmentation.plan_transition_matrix(_t(spark, tables_dir)["subscription"])


def renewal_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segmentation.renewal_rate(_t(spark, tables_dir)["subscription"], AS_OF)


def over_cap_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return segmentation.over_cap_usage(t["subscription"], t["service_plan"], t["visit"])


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segmentation.cohort_retention(_t(spark, tables_dir)["subscription"])


def revenue_by_plan_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return segmentation.revenue_by_plan_month(t["subscription"], t["service_plan"])


def churned_customers_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segmentation.churned_customers_monthly(_t(spark, tables_dir)["subscription"], AS_OF)
