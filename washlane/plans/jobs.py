"""Named integrity, loading and maintenance jobs of signature ``(spark, tables_dir)``.

Jobs that write take their output folder from ``washlane.session.job_folder``:
a new folder under the session's shared checkpoint folder for every run.
Their returned DataFrames read what was written, so a summary always reflects
the files on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from washlane.functions.calendar import add_months, month_start, ts_lit
from washlane.operators import identity, integrity, keys, maintenance, reference_audit
from washlane.plans.params import AS_OF, CASCADE_DELETE_BEFORE, LATE_VISITS_FROM, RETIRED
from washlane.session import job_folder, stored
from washlane.sources.parts import read_parts
from washlane.sources.schema import LAYOUT, MONTH_PARTITION, SCHEMAS, TABLES
from washlane.sources.tables import assign_keys, read_tables, read_written_table, table_path, with_layout_columns, write_table


def primary_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.primary_key_violations(read_tables(spark, tables_dir))


def not_null_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.not_null_violations(read_tables(spark, tables_dir))


def check_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.check_violations(read_tables(spark, tables_dir), AS_OF)


def length_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.length_violations(read_tables(spark, tables_dir))


def foreign_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.foreign_key_violations(read_tables(spark, tables_dir))


def integrity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.integrity_summary(read_tables(spark, tables_dir), AS_OF)


def incremental_reference_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broken references per foreign key after each month's batch; returns the counts that the audit keeps.

    The dated tables are first laid out by month, so that each batch reads its own
    month's files only. Rows without a date come with the first batch.
    """
    t = read_tables(spark, tables_dir)
    folder = job_folder(spark, "reference_audit")
    days = []
    for name in reference_audit.ARRIVING:
        # each row stays in its task: a batch reads whole months, so their order does not matter
        with_layout_columns(t[name], name).write.partitionBy(MONTH_PARTITION).parquet(table_path(folder, name))
        dated = F.col(LAYOUT[name]["month_of"]).cast("date")
        days += [day for day in t[name].agg(F.min(dated), F.max(dated)).first() if day]
    month = first = month_start(min(days)) if days else None
    while days and month <= max(days):
        batch = {}
        for name in reference_audit.ARRIVING:
            batch[name] = read_written_table(spark, name, table_path(folder, name), since=month, until=month)
            if month == first:
                batch[name] = batch[name].unionByName(t[name].where(F.col(LAYOUT[name]["month_of"]).isNull()))
        reference_audit.audit_batch(spark, f"{folder}/audit", month, batch, t)
        month = add_months(month, 1)
    return reference_audit.audit_counts(spark, f"{folder}/audit")


def load_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the raw tables with their declared schemas and write them in their layouts."""
    return maintenance.load_tables(spark, read_tables(spark, tables_dir), job_folder(spark, "load_tables"))


def validated_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load only the tables that break no rule."""
    return maintenance.validated_load(spark, read_tables(spark, tables_dir), job_folder(spark, "validated_load"),
                                      AS_OF)


def assign_customer_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense customer keys from 1 in sign-up order (ties by customer id)."""
    customers = read_tables(spark, tables_dir)["wash_customer"].select("customer_id", "created_date")
    return assign_keys(customers, "customer_id", ["created_date", "customer_id"]).select("customer_id", "new_id")


def dedupe_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return maintenance.dedupe_rows(read_tables(spark, tables_dir)["visit"])


def quarantine_invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split visits into clean and quarantined rows, written apart; returns the verdicts."""
    t = read_tables(spark, tables_dir)
    folder = job_folder(spark, "quarantine_invalid_rows")
    maintenance.quarantine_visits(t["visit"], t["subscription"], t["vehicle"], t["store"]).write.partitionBy(
        "status").parquet(folder)
    return spark.read.parquet(folder).select("visit_id", "status", "reasons")


def _delete_and_count(spark: SparkSession, tables_dir: str, job: str, doomed: dict[str, F.Column], names) -> DataFrame:
    """Delete with all dependants, write what is left of the tables ``names`` and count their rows."""
    t = read_tables(spark, tables_dir)
    folder = job_folder(spark, job)
    kept, _ = maintenance.cascade_delete(t, doomed, lambda keys: stored(keys, f"{job}_keys"))
    for name in names:
        write_table(kept[name], name, table_path(folder, name))
    before = maintenance.row_counts({n: t[n] for n in names}, "rows_before")
    after = maintenance.row_counts(read_tables(spark, folder, names), "rows_after")
    return (before.join(after, "table_name")
            .select("table_name", "rows_before", (F.col("rows_before") - F.col("rows_after")).alias("rows_deleted"),
                    "rows_after"))


def cascade_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete customers signed up before the cut-off day and everything depending on them."""
    return _delete_and_count(spark, tables_dir, "cascade_delete",
                             {"wash_customer": F.col("created_date") < ts_lit(CASCADE_DELETE_BEFORE)},
                             ("wash_customer", "vehicle", "payment", "subscription", "visit"))


def retire_master_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete a province, brand, store, plan and payment method and everything depending on them."""
    doomed = {name: F.col(f"{name}_id" if name != "service_plan" else "plan_id") == key for name, key in RETIRED.items()}
    return _delete_and_count(spark, tables_dir, "retire_master_data", doomed, TABLES)


def payment_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the payment feed into a payment table keyed by id."""
    root = job_folder(spark, "payment_upsert")
    maintenance.upsert_table(spark, root, read_tables(spark, tables_dir)["payment"], "payment_id", SCHEMAS["payment"])
    return read_parts(spark, root, SCHEMAS["payment"])


def visit_history_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the late deliveries to the stored visit history and write only the months they touch."""
    return maintenance.restate_visits(spark, job_folder(spark, "visit_history"), read_tables(spark, tables_dir)["visit"],
                                      spark.read.parquet(table_path(tables_dir, "visit_delivery")), LATE_VISITS_FROM)


def compact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Give all tables dense 32-bit keys; returns the new keys of the subscriptions."""
    return keys.compact_keys(spark, read_tables(spark, tables_dir), job_folder(spark, "compact_keys"))


def merge_duplicate_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the records of one person into one and move what belongs to them; returns the kept customers."""
    return identity.merge_duplicate_customers(spark, read_tables(spark, tables_dir), job_folder(spark, "merged_customers"))
