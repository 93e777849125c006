"""The labelled trajectory: cleaning, deduplication and topology attachment.

Raw ``coords`` arrive as a running engine delivers them: whole frames twice,
late frames, truncated frames and NaN blow-ups.  Every analysis starts from
one row per ``(run_id, frame, atom_id)``.  Deduplication is a shuffle, so
callers say how the result will be used next:

* ``BY_FRAME``  -- per-frame work (centroids, RMSD, geometry, imaging,
  hydrogen bonds) clusters on ``(run_id, frame)``;
* ``None``      -- per-atom work over all frames (averages) clusters on the
  full key, then combines partial sums, since one atom's history grows with
  the run.

The hash exchange of a dedup ``BY_FRAME`` also satisfies the later aggregate,
window or join on those keys, so the whole analysis costs one shuffle of the
trajectory, and no group is larger than a frame.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY = ["run_id", "frame", "atom_id"]
BY_FRAME = ("run_id", "frame")
XYZ = ["x", "y", "z"]
LABELS = ["atom_name", "res_name", "res_id", "mol_id", "mass"]
LABELLED = ["run_id", "frame", "atom_id", "atom_name", "res_name", "res_id", "mol_id", "mass", "x", "y", "z"]
MASKED = ["run_id", "frame", "atom_id", "atom_name", "res_name", "res_id", "x", "y", "z"]


def clean_runs(runs: DataFrame, systems: DataFrame) -> DataFrame:
    """One row per run with its system: the run dimension of every job.

    Repeated ``runs`` rows are identical copies, so ``dropDuplicates`` on the
    key is exact.  Labels and system names are trimmed; a run whose system
    is unknown keeps null system columns.
    """
    r = runs.dropDuplicates(["run_id"]).select(
        "run_id", "system_id", F.trim("label").alias("label"), "dt_ps", "temperature_k", "started_at"
    )
    s = systems.dropDuplicates(["system_id"]).select(
        "system_id",
        F.trim("name").alias("system_name"),
        "kind",
        "n_atoms",
        (F.col("box_x").isNotNull() & F.col("box_y").isNotNull() & F.col("box_z").isNotNull()).alias("has_box"),
    )
    return r.join(s, "system_id", "left").select(
        "run_id", "system_id", "label", "dt_ps", "temperature_k", "started_at",
        "system_name", "kind", "n_atoms", "has_box",
    )


def run_systems(runs: DataFrame) -> DataFrame:
    """``(run_id, system_id)``, one row per run (copies removed)."""
    return runs.select("run_id", "system_id").dropDuplicates(["run_id"])


BROADCAST_ROWS = 2_000_000
SALTS = 64


def join_dimension(fact: DataFrame, dim: DataFrame, on: Sequence[str] | str, how: str = "inner",
                   max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join a small dimension table, broadcast only behind a size check.

    Used where the join key is coarse (``run_id``) and one key may hold a
    large share of ``fact``.  ``dim`` has one row per key and a few numbers a
    row, so ``max_rows`` rows stay near 100 MB.  Beyond that, both sides are
    shuffled on the key and a salt: ``dim`` is repeated for each of ``SALTS``
    salts, and the rows of one key spread over as many tasks.  ``how`` is
    ``inner`` or ``left``.
    """
    if dim.count() <= max_rows:
        return fact.join(F.broadcast(dim), on, how)
    keys = [on] if isinstance(on, str) else list(on)
    salt = F.pmod(F.xxhash64(*fact.columns), F.lit(SALTS)).cast("int")
    copies = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return fact.withColumn("_salt", salt).join(copies, [*keys, "_salt"], how).drop("_salt")


BROADCAST_BYTES = 64 << 20


def join_sized(fact: DataFrame, dim: DataFrame, on: Sequence[str] | str, values: Column, how: str = "inner") -> DataFrame:
    """``join_dimension`` for a table of arrays, broadcast only up to ``BROADCAST_BYTES``.

    ``values`` is the number of 8-byte values a row of ``dim`` holds.
    """
    size = dim.agg(F.sum(values)).first()[0] or 0
    return join_dimension(fact, dim, on, how, max_rows=BROADCAST_ROWS if 8 * size <= BROADCAST_BYTES else -1)


def topology_atoms(atoms: DataFrame) -> DataFrame:
    """Atoms with trimmed names, one row per ``(system_id, atom_id)``."""
    return atoms.dropDuplicates(["system_id", "atom_id"]).select(
        "system_id", "atom_id", F.trim("atom_name").alias("atom_name"), "res_name", "res_id", "mol_id", "mass"
    )


TASK_ROWS = 500_000


def task_count(spark: SparkSession, rows: int) -> int:
    """Tasks for a shuffle of ``rows`` trajectory rows.

    Each gets about ``TASK_ROWS`` rows, so a task's memory stays the same
    however long the trajectory is.
    """
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / TASK_ROWS))


def _keys_present() -> Column:
    """Keys are promised non-null; stating it up front keeps every branch of
    a plan over the same rows identical, so Spark reuses one exchange for
    all of them instead of scanning again."""
    return F.col("run_id").isNotNull() & F.col("frame").isNotNull() & F.col("atom_id").isNotNull()


def _clustered(df: DataFrame, cluster: Sequence[str], tasks: int | None) -> DataFrame:
    return df.repartition(tasks, *cluster) if tasks else df.repartition(*cluster)


def dedup(coords: DataFrame, cluster: Sequence[str] | None = BY_FRAME, cols: Sequence[str] | None = None,
          tasks: int | None = None) -> DataFrame:
    """One row per ``(run_id, frame, atom_id)``.

    Repeated deliveries carry equal coordinates, so keeping any one of them
    is exact.  ``cluster`` names the hash partitioning the dedup shuffle
    uses; pass the keys of the next aggregate so it needs no exchange of its
    own.  ``cluster=None`` leaves the choice to the optimizer.  ``tasks`` is
    the number of tasks to cluster into, by default Spark's choice.
    """
    cols = list(cols) if cols else KEY + XYZ
    df = coords.select(*cols).filter(_keys_present())
    if cluster:
        df = _clustered(df, cluster, tasks)
    return df.dropDuplicates(KEY)


def attach_topology(
    coords: DataFrame,
    runs: DataFrame,
    atoms: DataFrame,
    atom_filter: Column | None = None,
    cluster: Sequence[str] | None = BY_FRAME,
    keep_system: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Label each coordinate row with atom name, residue, molecule and mass.

    Coordinates join the run dimension on ``run_id`` and the topology on
    ``(system_id, atom_id)``; rows of unknown runs or atoms are dropped.
    ``atom_filter`` is a predicate on the label columns applied *before* the
    dedup shuffle, so selections never move unselected rows.  Both dimension
    tables are topology-sized; adaptive execution broadcasts them when their
    measured size allows and falls back to a shuffle join otherwise.
    ``cluster`` and ``tasks`` are as in ``dedup``.
    """
    topo = topology_atoms(atoms)
    if atom_filter is not None:
        topo = topo.filter(atom_filter)
    labelled = join_dimension(coords.select(*KEY, *XYZ).filter(_keys_present()), run_systems(runs), "run_id").join(
        topo, ["system_id", "atom_id"]
    )
    if cluster:
        labelled = _clustered(labelled, cluster, tasks)
    cols = LABELLED + (["system_id"] if keep_system else [])
    # The labels are fixed by (run, atom), so grouping on them as well forms
    # the same groups as the key alone; only the doubles x, y, z are then
    # aggregated, which keeps the dedup a hash aggregate instead of a sort.
    return labelled.dropDuplicates(KEY + ["system_id", *LABELS]).select(*cols)


def is_water() -> Column:
    return F.trim(F.col("res_name")) == "WAT"
