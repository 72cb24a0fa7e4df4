"""Stored tables: typed copies, team-partitioned tables, catalog tables.

Parquet (Snappy) is the default format; ``fmt`` is passed through to Spark,
so another installed table format can be named instead.  Every read takes a
fixed schema.  Errors propagate: a failed read or write raises, it never
leaves old rows to be read back as if new.  An empty DataFrame is written as
an empty table that reads back as zero rows.

Partitioned layout
------------------
Hive-style partition folders cannot tell an empty string from NULL: both land
in ``__HIVE_DEFAULT_PARTITION__``.  Each string partition column ``c``
therefore gets a stored boolean ``c_is_empty``; readers decode it, so values
such as ``''``, ``'007'`` or ``'billing north '`` come back exactly as
written.  Before writing, rows are rebalanced on the partition columns (an
adaptive shuffle that splits a hot team over several tasks instead of sending
it to one) and sorted within each task by the partition columns and
``sort_by`` columns, so files hold contiguous key ranges that Parquet
min/max statistics can skip.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, BooleanType

DEFAULT_FORMAT = "parquet"
#: Rows per output file; files roll over so no single file grows unbounded.
MAX_RECORDS_PER_FILE = 5_000_000


def _as_list(cols) -> list[str]:
    if cols is None:
        return []
    return [cols] if isinstance(cols, str) else list(cols)


def write_table(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT,
                mode: str = "overwrite") -> None:
    """Write ``df`` to ``path`` (overwrite by default)."""
    df.write.format(fmt).mode(mode).save(path)


def read_table(spark: SparkSession, path: str, schema: StructType | str,
               fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Read a stored table by path with a fixed schema."""
    return spark.read.schema(schema).format(fmt).load(path)


def empty_flag(col: str) -> str:
    return f"{col}_is_empty"


def _string_partitions(schema: StructType, partition_cols: Sequence[str]) -> list[str]:
    types = {f.name: f.dataType for f in schema.fields}
    return [c for c in partition_cols if isinstance(types[c], StringType)]


def to_partitioned_layout(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Add the ``<col>_is_empty`` flags the partitioned layout stores."""
    for c in _string_partitions(df.schema, partition_cols):
        df = df.withColumn(empty_flag(c), F.coalesce(F.col(c) == F.lit(""), F.lit(False)))
    return df


def stored_schema(schema: StructType, partition_cols: Sequence[str]) -> StructType:
    """Schema of the stored files: data columns, flags, then partition columns."""
    partition_cols = list(partition_cols)
    flags = [StructField(empty_flag(c), BooleanType(), True)
             for c in _string_partitions(schema, partition_cols)]
    data = [f for f in schema.fields if f.name not in partition_cols]
    parts = [f for f in schema.fields if f.name in partition_cols]
    return StructType(data + flags + parts)


def from_partitioned_layout(df: DataFrame, schema: StructType,
                            partition_cols: Sequence[str]) -> DataFrame:
    """Decode the flags and restore ``schema``'s column order."""
    strings = set(_string_partitions(schema, partition_cols))
    out = []
    for f in schema.fields:
        if f.name in strings:
            out.append(F.when(F.col(empty_flag(f.name)), F.lit(""))
                       .otherwise(F.col(f.name)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def partition_value_filter(col: str, value: str | None) -> Column:
    """Predicate on the stored columns selecting partition ``col = value``.

    It is written on the partition column itself, so Spark prunes folders.
    """
    if value is None:
        return F.col(col).isNull() & ~F.col(empty_flag(col))
    if value == "":
        return F.col(col).isNull() & F.col(empty_flag(col))
    return F.col(col) == F.lit(value)


def write_partitioned(df: DataFrame, path: str, partition_cols: str | Sequence[str],
                      sort_by: str | Sequence[str] | None = None, fmt: str = DEFAULT_FORMAT,
                      mode: str = "overwrite",
                      max_records_per_file: int = MAX_RECORDS_PER_FILE,
                      separate_files: bool = False) -> None:
    """Write ``df`` partitioned by ``partition_cols`` (a name or a list).

    With ``separate_files`` the files of a partition hold ranges of the
    ``sort_by`` columns that follow each other, so a reader of one value skips
    the other files.  This samples ``df`` first.

    ``mode="overwrite"`` replaces every partition of the table;
    ``mode="append"`` only adds files.
    """
    parts = _as_list(partition_cols)
    order = parts + [c for c in _as_list(sort_by) if c not in parts]
    stored = to_partitioned_layout(df, parts)
    dealt = stored.repartitionByRange(*order) if separate_files else stored.hint("rebalance", *parts)
    laid_out = dealt.sortWithinPartitions(*order)
    (laid_out.write.format(fmt).mode(mode).partitionBy(*parts)
     .option("maxRecordsPerFile", max_records_per_file).save(path))


def read_partitioned_raw(spark: SparkSession, path: str, schema: StructType,
                         partition_cols: str | Sequence[str],
                         fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """The stored columns (data, flags, partitions) before decoding."""
    return spark.read.schema(stored_schema(schema, _as_list(partition_cols))) \
        .format(fmt).load(path)


def read_partitioned(spark: SparkSession, path: str, schema: StructType,
                     partition_cols: str | Sequence[str], fmt: str = DEFAULT_FORMAT,
                     where: Column | None = None) -> DataFrame:
    """Read a partitioned table back with ``schema``'s values and column order.

    ``where`` is applied to the stored columns before decoding; build it with
    :func:`partition_value_filter` to prune partitions.
    """
    parts = _as_list(partition_cols)
    raw = read_partitioned_raw(spark, path, schema, parts, fmt)
    if where is not None:
        raw = raw.where(where)
    return from_partitioned_layout(raw, schema, parts)


def save_catalog_table(df: DataFrame, name: str, path: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Register ``df`` as catalog table ``name`` stored at ``path``, by overwrite."""
    df.write.format(fmt).mode("overwrite").option("path", path).saveAsTable(name)


def replace_catalog_table(df: DataFrame, name: str, root: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Publish ``df`` as catalog table ``name`` in one step, while others read it.

    The rows are written to a new folder under ``root``, and only then the table
    is pointed there.  If writing fails, the table keeps its rows and the error
    is raised.  A reader that began before goes on with the rows it began with.
    """
    spark, path = df.sparkSession, f"{root.rstrip('/')}/{uuid.uuid4().hex}"
    df.write.format(fmt).save(path)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path, fmt, df.schema)


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)
