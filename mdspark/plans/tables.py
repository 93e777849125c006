"""Reading the input tables of a data folder.

A data folder holds one Parquet dataset per table (``coords.parquet``,
``atoms.parquet``, ...).  Only the columns a job selects are read, and
filters on them reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("systems", "atoms", "runs", "coords", "topology_files", "trajectory_files", "atom_lines")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Attribute access to the tables of one folder: ``Tables(spark, d).coords``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return table(self.spark, self.data_dir, name)
