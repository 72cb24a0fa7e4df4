"""Load the input tables of one data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Schemas are fixed, never inferred, so a column of the wrong type fails the
read instead of silently changing meaning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from callboard import schemas

TABLE_SCHEMAS = {
    "interactions": schemas.INTERACTIONS_SCHEMA,
    "agents": schemas.AGENTS_SCHEMA,
    "supervisors": schemas.SUPERVISORS_SCHEMA,
    "publish_log": schemas.PUBLISH_LOG_SCHEMA,
    "interaction_lines": "line_id BIGINT, source_file STRING, line_no INT, line STRING",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class Inputs:
    """The three inputs of the enrichment, as raw DataFrames."""

    interactions: DataFrame
    agents: DataFrame
    supervisors: DataFrame


def read_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    return Inputs(read_table(spark, data_dir, "interactions"),
                  read_table(spark, data_dir, "agents"),
                  read_table(spark, data_dir, "supervisors"))
