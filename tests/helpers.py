"""Builders for small hand-made inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

COORDS = "run_id bigint, frame int, atom_id int, x double, y double, z double"
ATOMS = "system_id bigint, atom_id int, atom_name string, res_name string, res_id int, mol_id int, mass double"
RUNS = "run_id bigint, system_id bigint"


def coords(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows ``(run_id, frame, atom_id, x, y, z)``."""
    return spark.createDataFrame([(int(r), int(f), int(a), float(x), float(y), float(z)) for r, f, a, x, y, z in rows], COORDS)


def frame_of(points: list[tuple[float, float, float]], frame: int = 1, run: int = 1) -> list[tuple]:
    return [(run, frame, i + 1, *p) for i, p in enumerate(points)]
