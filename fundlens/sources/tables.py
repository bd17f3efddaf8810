"""Read the raw input tables of one data folder with their declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fundlens import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir``: ``name.parquet`` (a file or a folder)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class FundingInputs:
    """The raw tables of one data folder, read lazily."""

    deposits: DataFrame
    loans: DataFrame
    lines: DataFrame
    line_changes: DataFrame
    run_log: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "FundingInputs":
        return cls(
            deposits=read_table(spark, data_dir, "deposit_snapshots"),
            loans=read_table(spark, data_dir, "loan_snapshots"),
            lines=read_table(spark, data_dir, "funding_lines"),
            line_changes=read_table(spark, data_dir, "funding_line_changes"),
            run_log=read_table(spark, data_dir, "run_log"),
        )
