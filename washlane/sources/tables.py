"""Read, write, append and key the twelve tables.

* ``read_table`` scans one table with its declared schema (never inferred).
* ``read_tables`` returns a lazy name -> DataFrame mapping; unused tables cost nothing.
* ``write_table`` writes a table in its query-friendly layout: month partitions
  for the dated facts and a sort order within files that stands in for the
  secondary indexes, so date filters prune partitions and joins on the sort
  keys read clustered data.
* ``append_rows`` bulk-inserts text-typed rows by column name.
* ``assign_keys`` gives dense surrogate keys in a stated order without funnelling
  all rows through one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from washlane.operators.ordering import numbered_rows
from washlane.sources.schema import LAYOUT, MONTH_PARTITION, SCHEMAS, TABLES


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}" if fmt == "parquet" else f"{folder.rstrip('/')}/{name}"


def read_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan one table at ``path`` with its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).format(fmt).load(path)
    return df.select(*SCHEMAS[name].fieldNames())


class TableFolder(Mapping):
    """The tables of one folder, each scanned only when first asked for.

    Creating a DataFrame lists its files, so a job that needs three tables
    should not pay for twelve.
    """

    def __init__(self, spark: SparkSession, folder: str, names=TABLES, fmt: str = "parquet"):
        self._spark, self._folder, self._names, self._fmt = spark, folder, tuple(names), fmt
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self._spark, name, table_path(self._folder, name, self._fmt), self._fmt)
        return self._cache[name]

    def __iter__(self):
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def read_tables(spark: SparkSession, folder: str, names=TABLES, fmt: str = "parquet") -> TableFolder:
    """All (or some) tables of a folder holding ``<name>.parquet`` files or folders, read lazily."""
    return TableFolder(spark, folder, names, fmt)


def with_layout_columns(df: DataFrame, name: str) -> DataFrame:
    """Add the month partition column a table's layout asks for, if any."""
    layout = LAYOUT.get(name, {})
    if "month_of" in layout:
        df = df.withColumn(MONTH_PARTITION, F.date_format(F.col(layout["month_of"]), "yyyy-MM"))
    return df


def write_table(df: DataFrame, name: str, path: str, mode: str = "errorifexists", gathered: bool = False) -> None:
    """Write ``df`` as table ``name`` at ``path`` in the table's layout.

    Dated facts are partitioned by month (NULL dates land in the default
    partition); each partition's rows are clustered by the layout's sort keys.
    The month partition column holds 'yyyy-MM' text. ``read_tables`` opens a
    folder of tables written as ``<name>.parquet``. With ``gathered`` the rows of
    a month already lie in few partitions and are not moved.
    """
    layout = LAYOUT.get(name, {})
    out = with_layout_columns(df, name)
    sort_keys = list(layout.get("sort", ()))
    if "month_of" in layout:
        # ranges of (month, sort keys): few files per month, a busy month spread over
        # several, and each file with a narrow range of keys
        out = out if gathered else out.repartitionByRange(MONTH_PARTITION, *sort_keys)
        out = out.sortWithinPartitions(MONTH_PARTITION, *sort_keys)
        out.write.mode(mode).partitionBy(MONTH_PARTITION).parquet(path)
    elif sort_keys:
        out.sortWithinPartitions(*sort_keys).write.mode(mode).parquet(path)
    else:
        out.write.mode(mode).parquet(path)


def read_written_table(spark: SparkSession, name: str, path: str, since=None, until=None) -> DataFrame:
    """Read a table written by ``write_table``; the partition column is dropped.

    ``since`` and ``until`` bound a dated table to whole months, first and last
    included, and only those months' files are read.
    """
    schema = SCHEMAS[name]
    if "month_of" not in LAYOUT.get(name, {}):
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField(MONTH_PARTITION, T.StringType(), True)])).parquet(path)
    if since is not None:
        rows = rows.where(F.col(MONTH_PARTITION) >= f"{since:%Y-%m}")
    if until is not None:
        rows = rows.where(F.col(MONTH_PARTITION) <= f"{until:%Y-%m}")
    return rows.select(*schema.fieldNames())


def coerced(rows: DataFrame, field: T.StructField, safe: bool = False) -> F.Column:
    """Column ``field.name`` of ``rows`` cast to the field's declared type.

    Text numbers and dates are trimmed first; text timestamps use
    'yyyy-MM-dd HH:mm:ss' (a date alone also parses). With ``safe`` a value that
    does not parse becomes NULL instead of failing the job.
    """
    c = F.col(field.name)
    is_text = isinstance(rows.schema[field.name].dataType, T.StringType)
    if is_text and isinstance(field.dataType, T.TimestampNTZType) and not safe:
        c = F.to_timestamp_ntz(F.trim(c))
    elif is_text and isinstance(field.dataType, (T.LongType, T.IntegerType, T.ShortType, T.DecimalType, T.DateType,
                                                 T.TimestampNTZType)):
        c = F.trim(c)
    return c.try_cast(field.dataType) if safe else c.cast(field.dataType)


def coerce_to_schema(rows: DataFrame, name: str) -> DataFrame:
    """Cast rows (often all text) to table ``name``'s declared types, by column name.

    Columns the table declares but ``rows`` lacks become NULL; extra columns are
    dropped. A value that does not parse fails the job, as a refused insert does.
    """
    present = set(rows.columns)
    return rows.select(*[
        (coerced(rows, field) if field.name in present else F.lit(None).cast(field.dataType)).alias(field.name)
        for field in SCHEMAS[name].fields])


def append_rows(existing: DataFrame, rows: DataFrame, name: str) -> DataFrame:
    """Bulk insert: ``rows`` coerced to the declared types and appended by column name."""
    return existing.select(*SCHEMAS[name].fieldNames()).unionByName(coerce_to_schema(rows, name))


def assign_keys(rows: DataFrame, key: str, order_by: list[str], new_key: str = "new_id",
                start: int = 1) -> DataFrame:
    """Dense keys ``start, start+1, ...`` following ``order_by`` (which must be total).

    A global ``row_number`` would move every row into one task; ``numbered_rows``
    numbers range partitions side by side.
    """
    return (numbered_rows(rows, order_by, name=new_key)
            .withColumn(new_key, (F.col(new_key) + F.lit(start)).cast("long")))
