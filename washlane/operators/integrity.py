"""Integrity audits: the schema's key, not-null, check, length, type and foreign-key rules.

Parquet enforces none of these rules, so each audit scans whole tables and
returns one row per violation as ``(table_name, constraint_name, row_key, ...)``
with ``row_key`` the row's primary key. Audits return keys, never cell values.
``tables`` maps table names to DataFrames; tables that are absent are skipped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from washlane.functions.calendar import add_months, as_date, date_lit
from washlane.operators.common import ROWS_PER_PART, spread
from washlane.sources.schema import ALLOWED_CAPS, FOREIGN_KEYS, MAX_LENGTH, NOT_NULL, SCHEMAS, TABLES, primary_key
from washlane.sources.tables import coerced

VIOLATION_COLUMNS = ("table_name", "constraint_name", "row_key")


def _union(frames: list[DataFrame], empty_like: DataFrame | None = None) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames) if frames else empty_like


def _per_row_violations(df: DataFrame, table: str, rules: dict[str, F.Column],
                         row_key: F.Column | None = None) -> DataFrame:
    """One row per input row and broken rule, from a single scan of ``df``.

    ``rules`` maps constraint names to a boolean column that is true when the
    row breaks the rule; ``row_key`` defaults to the table's primary key.
    """
    names = F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()])
    key = F.col(primary_key(table)) if row_key is None else row_key
    return (df.select(key.alias("row_key"),
                      F.explode(F.filter(names, lambda n: n.isNotNull())).alias("constraint_name"))
            .select(F.lit(table).alias("table_name"), "constraint_name", "row_key"))


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Keys held by more than one row, and NULL keys, per table, with their number of rows."""
    frames = []
    for table in TABLES:
        if table not in tables:
            continue
        key = primary_key(table)
        counted = spread(tables[table].select(F.col(key).alias("row_key")), "row_key").groupBy("row_key").agg(F.count(F.lit(1)).alias("occurrences"))
        frames.append(counted.where(F.col("row_key").isNull() | (F.col("occurrences") > 1))
                      .select(F.lit(table).alias("table_name"), F.lit(f"{table}_pkey").alias("constraint_name"),
                              "row_key", "occurrences"))
    return _union(frames)


def not_null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """NULLs in the required non-key columns; one scan per table."""
    frames = [_per_row_violations(tables[t], t, not_null_rules(t)) for t in TABLES
              if t in tables and not_null_rules(t)]
    return _union(frames)


def check_violations(tables: dict[str, DataFrame], as_of) -> DataFrame:
    """Values breaking the check rules; NULL values pass, as in SQL CHECK constraints.

    Rules: gender exactly 'M' or 'F'; born at least 18 years before ``as_of``;
    plan cap one of the allowed caps; active flag 0 or 1; rating 1 to 5.
    """
    frames = [_per_row_violations(tables[t], t, check_rules(t, as_of)) for t in TABLES
              if t in tables and check_rules(t, as_of)]
    return _union(frames)


def length_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Text longer (in characters) than its declared column length."""
    frames = [_per_row_violations(tables[t], t, length_rules(t)) for t in TABLES if t in tables and length_rules(t)]
    return _union(frames)


def type_violations(rows: DataFrame, table: str) -> DataFrame:
    """Values of a text delivery for ``table`` that do not fit their declared types.

    A non-NULL value breaks ``<table>_<column>_type`` when it does not parse as
    the column's type (so an amount of more than 19 digits breaks DECIMAL(19,0)),
    and ``<table>_<column>_length`` when text is longer than declared. The rows
    are checked in one scan before any load; ``row_key`` is the parsed primary
    key, NULL when the key itself does not parse.
    """
    present = set(rows.columns)
    rules = {}
    for field in SCHEMAS[table].fields:
        if field.name not in present:
            continue
        raw = F.col(field.name)
        if not isinstance(field.dataType, T.StringType):
            rules[f"{table}_{field.name}_type"] = raw.isNotNull() & coerced(rows, field, safe=True).isNull()
        elif field.name in MAX_LENGTH.get(table, {}):
            rules[f"{table}_{field.name}_length"] = F.char_length(raw) > MAX_LENGTH[table][field.name]
    return _per_row_violations(rows, table, rules, coerced(rows, SCHEMAS[table][primary_key(table)], safe=True))


def not_null_rules(table: str) -> dict[str, F.Column]:
    """Constraint name -> 'row breaks it' for the required columns of ``table``."""
    return {f"{table}_{c}_not_null": F.col(c).isNull() for c in NOT_NULL.get(table, ())}


def check_rules(table: str, as_of) -> dict[str, F.Column]:
    """Constraint name -> 'row breaks it' for the check rules of ``table`` (NULL passes)."""
    adult_by = add_months(as_date(as_of), -18 * 12)
    rules = {
        "wash_customer": {
            "wash_customer_gender_check": ~F.col("gender").isin("M", "F"),
            "wash_customer_date_of_birth_check": F.col("date_of_birth") > date_lit(adult_by),
        },
        "service_plan": {
            "service_plan_max_visit_per_month_check": ~F.col("max_visit_per_month").isin(*ALLOWED_CAPS),
        },
        "subscription": {"subscription_is_active_check": ~F.col("is_active").between(0, 1)},
        "visit": {"visit_rating_check": ~F.col("rating").between(1, 5)},
    }
    return rules.get(table, {})


def length_rules(table: str) -> dict[str, F.Column]:
    """Constraint name -> 'row breaks it' for the declared text lengths of ``table``."""
    return {f"{table}_{c}_length": F.char_length(c) > n for c, n in MAX_LENGTH.get(table, {}).items()}


def orphan_values(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Distinct non-NULL values of ``child.column`` that name no parent row.

    Child values are reduced to distinct values before the anti join, so the
    join moves one row per referenced key rather than one per child row.
    """
    refs = child.where(F.col(column).isNotNull()).select(F.col(column).alias("ref_key")).distinct()
    return refs.join(parent.select(F.col(parent_key).alias("ref_key")), "ref_key", "left_anti")


def foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL reference names no parent row, over all foreign keys.

    Each child is joined once with each parent. Parents of up to ``ROWS_PER_PART``
    rows are broadcast, so references to a busy store never gather in one task.
    For larger ones both sides are dealt by key over parts of about that many rows.
    """
    frames = []
    rows = {t: tables[t].count() for t in TABLES if t in tables}
    for child, column, parent, parent_key in FOREIGN_KEYS:
        if child not in tables or parent not in tables:
            continue
        refs = tables[child].where(F.col(column).isNotNull()).select(
            F.col(primary_key(child)).alias("row_key"), F.col(column).alias("ref_key"))
        known = tables[parent].select(F.col(parent_key).alias("ref_key"))
        if rows[parent] > ROWS_PER_PART:
            parts = max(rows[child], rows[parent]) // ROWS_PER_PART + 1
            refs, known = refs.repartition(parts, "ref_key"), known.repartition(parts, "ref_key")
        else:
            known = F.broadcast(known)
        frames.append(refs.join(known, "ref_key", "left_anti").select(
            F.lit(child).alias("table_name"), F.lit(f"{child}_{column}_fkey").alias("constraint_name"), "row_key", "ref_key"))
    return _union(frames)


def all_violations(tables: dict[str, DataFrame], as_of) -> DataFrame:
    """Every violation as (table_name, constraint_name, row_key); a repeated key counts once."""
    parts = [
        primary_key_violations(tables),
        not_null_violations(tables),
        check_violations(tables, as_of),
        length_violations(tables),
        foreign_key_violations(tables),
    ]
    return _union([p.select(*VIOLATION_COLUMNS) for p in parts if p is not None])


def integrity_summary(tables: dict[str, DataFrame], as_of) -> DataFrame:
    """Number of violations per (table, rule) across all audits; unbroken rules are absent.

    Counts only, so no violation row is materialised. The not-null, check and
    length rules of a table are counted in one aggregation over one scan. The
    keys of all tables are counted in one shuffle, tagged by table. All foreign
    keys are checked in one anti join: every child's references, reduced to
    per-value counts, against the tagged keys of every parent.
    """
    present = [t for t in TABLES if t in tables]
    frames = []
    for table in present:
        rules = {**not_null_rules(table), **check_rules(table, as_of), **length_rules(table)}
        if rules:
            counted = tables[table].agg(*[F.count(F.when(broken, 1)).alias(name) for name, broken in rules.items()])
            frames.append(counted.select(F.explode(F.array(*[
                F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("constraint_name"),
                         F.col(name).alias("violations")) for name in rules])).alias("r")).select("r.*"))
    keys = (spread(_union([tables[t].select(F.lit(TABLES.index(t)).alias("parent"), F.col(primary_key(t)).alias("ref_key")) for t in present]),
                   "parent", "ref_key").groupBy("parent", "ref_key").agg(F.count(F.lit(1)).alias("_n")))
    frames.append(keys.where(F.col("ref_key").isNull() | (F.col("_n") > 1))
                  .groupBy("parent").agg(F.count(F.lit(1)).alias("violations"))
                  .withColumn("table_name", F.array(*[F.lit(t) for t in TABLES])[F.col("parent")])
                  .select("table_name", F.concat("table_name", F.lit("_pkey")).alias("constraint_name"),
                          "violations"))
    checked = [fk for fk in FOREIGN_KEYS if fk[0] in tables and fk[2] in tables]
    if checked:
        refs = _union([tables[child].select(F.explode(F.array(*[
            F.struct(F.lit(FOREIGN_KEYS.index(fk)).alias("fk"), F.lit(TABLES.index(fk[2])).alias("parent"), F.col(fk[1]).alias("ref_key"))
            for fk in checked if fk[0] == child])).alias("r")).select("r.*") for child in dict.fromkeys(fk[0] for fk in checked)])
        per_value = (spread(refs.where(F.col("ref_key").isNotNull()), "parent", "ref_key").groupBy("fk", "parent", "ref_key")
                     .agg(F.count(F.lit(1)).alias("_n")))
        rule = F.array(*[F.struct(F.lit(child).alias("table_name"), F.lit(f"{child}_{column}_fkey").alias("constraint_name"))
                         for child, column, _, _ in FOREIGN_KEYS])[F.col("fk")]
        frames.append(per_value.join(keys.select("parent", "ref_key"), ["parent", "ref_key"], "left_anti")
                      .groupBy("fk").agg(F.sum("_n").alias("violations")).select(rule.alias("r"), "violations").select("r.*", "violations"))
    summary = _union(frames)
    return summary.select("table_name", "constraint_name", F.col("violations").cast("long")).where(
        F.col("violations") > 0)


def violations_per_table(tables: dict[str, DataFrame], as_of) -> DataFrame:
    """(table_name, violations) for tables with at least one violation."""
    return (integrity_summary(tables, as_of).groupBy("table_name")
            .agg(F.sum("violations").cast("long").alias("violations")))
