"""Jobs over raw files on storage agree with the same jobs over landing tables.

One system's topology text and trajectory bodies are written out of the
small tables as plain files (the landing tables hold exactly such files),
then read back through ``UploadFiles`` and the command line.
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mdspark import cli
from mdspark.plans import files
from mdspark.sources import trajectory
from mdspark.sources.uploads import UploadFiles, read_trajectory_files

from compare import assert_same_rows


@pytest.fixture(scope="module")
def one_system(spark, small, tmp_path_factory):
    """(topology table id, topology path, trajectory dir) of the system with the most usable frames."""
    per_topology = (
        files.files_rmsd_atoms(spark, small, out_dir=str(tmp_path_factory.mktemp("rmsd-all")))
        .filter(F.col("rmsd").isNotNull())
        .groupBy("topology_file_id").count().orderBy(F.desc("count"), "topology_file_id").first()
    )
    assert per_topology is not None
    topo_id = per_topology["topology_file_id"]
    root = tmp_path_factory.mktemp("uploads")
    topo_rows = pq.read_table(f"{small}/topology_files.parquet").to_pylist()
    body = next(r["body"] for r in topo_rows if r["file_id"] == topo_id)
    topo_path = root / "system.prmtop"
    topo_path.write_text(body)
    traj_dir = root / "traj"
    traj_dir.mkdir()
    for r in pq.read_table(f"{small}/trajectory_files.parquet").to_pylist():
        if r["topology_file_id"] == topo_id:
            target = traj_dir / os.path.basename(r["file_name"])
            if not target.exists():
                target.write_bytes(r["body"])
    return topo_id, str(topo_path), str(traj_dir)


def _table_rows(df, topo_id, cols):
    return df.filter(F.col("topology_file_id") == topo_id).select(*cols).toPandas()


def test_upload_tables_have_landing_columns(spark, small, one_system):
    _, topo_path, traj_dir = one_system
    up = UploadFiles(spark, topo_path, traj_dir)
    landing = files.uploads(spark, small)
    assert up.topology_files.dtypes == landing.topology_files.dtypes
    assert up.trajectory_files.dtypes == landing.trajectory_files.dtypes
    assert up.topology_files.count() == 1


def test_file_frames_match(spark, small, one_system):
    topo_id, topo_path, traj_dir = one_system
    cols = ["run_name", "first_frame", "n_frames", "n_atoms"]
    got = files.trajectory_file_frames(spark, UploadFiles(spark, topo_path, traj_dir)).select(*cols).distinct().toPandas()
    want = _table_rows(files.trajectory_file_frames(spark, small), topo_id, cols).drop_duplicates()
    assert_same_rows(got, want)


def test_rmsd_matches(spark, small, one_system, tmp_path):
    topo_id, topo_path, traj_dir = one_system
    cols = ["run_name", "frame", "rmsd"]
    got = files.files_rmsd_atoms(spark, UploadFiles(spark, topo_path, traj_dir), out_dir=str(tmp_path / "a"))
    want = _table_rows(files.files_rmsd_atoms(spark, small, out_dir=str(tmp_path / "b")), topo_id, cols)
    assert len(want) > 0
    assert_same_rows(got.select(*cols).toPandas(), want, rel=1e-9, abs_tol=1e-9)


def test_files_read_in_ranges_give_the_same_rows(spark, one_system):
    _, topo_path, traj_dir = one_system
    whole = UploadFiles(spark, topo_path, traj_dir)
    ranged = UploadFiles(spark, topo_path, traj_dir, whole_bytes=0, range_bytes=1)
    cols = ["frame", "atom_id", "x", "y", "z", "time_ps"]
    want = trajectory.ingest_trajectory_files(whole.trajectory_files).select(*cols).toPandas()
    assert len(want) > 0
    assert_same_rows(trajectory.ingest_trajectory_files(ranged.trajectory_files).select(*cols).toPandas(), want)
    size = F.max(F.length("body"))
    assert ranged.trajectory_files.agg(size).first()[0] < whole.trajectory_files.agg(size).first()[0]

    stitched = [trajectory.stitch_trajectory(f, trajectory.file_positions(f)).drop("file_id", "directory").toPandas()
                for f in (ranged.trajectory_files, whole.trajectory_files)]
    assert_same_rows(*stitched)


def test_damaged_files_are_reported_whatever_their_size(spark, one_system, tmp_path):
    # Made-up damage: a file cut off in its last frame, one without a header, an empty one.
    _, topo_path, traj_dir = one_system
    whole = trajectory.trajectory_file_frames(UploadFiles(spark, topo_path, traj_dir).trajectory_files)
    assert whole.filter("complete").count() > 0
    for i, name in enumerate(sorted(os.listdir(traj_dir))):
        body = open(f"{traj_dir}/{name}", "rb").read()
        (tmp_path / name).write_bytes([body[:-1], b"not a trajectory", b""][i % 3])
    reasons = [
        {(r["file_name"], r["reason"]) for r in trajectory.unreadable_files(read_trajectory_files(spark, str(tmp_path), whole_bytes=n)).collect()}
        for n in (0, 1 << 30)
    ]
    assert reasons[0] == reasons[1] and len(reasons[0]) == len(os.listdir(traj_dir))


def test_command_line_writes_job_output(spark, small, one_system, tmp_path):
    topo_id, topo_path, traj_dir = one_system
    out = str(tmp_path / "mask")
    cli.run(spark, "files_mask", topo_path, traj_dir, out, cli.parse_params(["mask=@CA,N"]))
    cols = ["run_name", "frame", "atom_id", "atom_name", "x", "y", "z"]
    got = spark.read.parquet(out).select(*cols).toPandas()
    want = _table_rows(files.files_mask(spark, small, mask="@CA,N"), topo_id, cols)
    assert len(want) > 0
    assert_same_rows(got, want)


def test_command_line_parameters():
    assert cli.parse_params(["i=1", "x=2.5", "mask=@CA,N", "n=none", "strict=true"]) == {
        "i": 1, "x": 2.5, "mask": "@CA,N", "n": None, "strict": True,
    }
    with pytest.raises(SystemExit):
        cli.parse_params(["nonsense"])
