"""Streaming jobs: same result as the table jobs, whatever the batch split,
and a restart neither loses nor doubles rows."""

from __future__ import annotations

import shutil
import tempfile

import numpy as np
import pytest
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from mdspark.operators import structure
from mdspark.plans import analysis, files
from mdspark.operators import trajectory as T
from mdspark.sources import netcdf
from mdspark.streaming import jobs, store

from compare import assert_same_rows


def _landing(medium: str, parts: int, order: str = "as stored") -> str:
    """A folder whose coords table is a directory of ``parts`` files.

    ``order`` is how rows are spread over the files, which arrive in name
    order: ``as stored``, ``newest first`` (each file brings earlier frames
    than the one before, so every run's reference frame keeps moving back)
    or ``shuffled`` (frames arrive in pieces and are completed late).
    """
    folder = tempfile.mkdtemp(prefix="mdspark-test-landing-")
    table = pq.read_table(f"{medium}/coords.parquet")
    if order == "newest first":
        table = table.sort_by([("frame", "descending")])
    elif order == "shuffled":
        table = table.take(np.random.default_rng(3).permutation(table.num_rows))
    step = -(-table.num_rows // parts)
    import os
    os.makedirs(f"{folder}/coords.parquet")
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{folder}/coords.parquet/part-{i:03d}.parquet")
    for name in ("runs", "atoms", "systems"):
        shutil.copy(f"{medium}/{name}.parquet", f"{folder}/{name}.parquet")
    return folder


def _rows(df):
    """Rows as text, so that NaN compares equal to NaN."""
    return sorted(repr(tuple(r)) for r in df.collect())


def test_average_structure_over_many_batches(spark, medium):
    src = _landing(medium, 4)
    got = jobs.stream_average_structure(spark, src, max_files_per_trigger=1)
    want = structure.average_structure(T.dedup(spark.read.parquet(f"{medium}/coords.parquet"), None))
    g = {(r[0], r[1]): r for r in got.collect()}
    w = {(r[0], r[1]): r for r in want.collect()}
    assert g.keys() == w.keys()
    for k in w:
        assert g[k]["n_frames"] == w[k]["n_frames"]


def test_restart_neither_loses_nor_doubles(spark, medium):
    src = _landing(medium, 3)
    out = tempfile.mkdtemp(prefix="mdspark-test-stream-")
    first = _rows(jobs.ingest_coords_stream(spark, src, out_dir=out, max_files_per_trigger=1))
    again = _rows(jobs.ingest_coords_stream(spark, src, out_dir=out, max_files_per_trigger=1))
    assert first == again
    raw = spark.read.parquet(f"{medium}/coords.parquet")
    want = raw.groupBy("run_id", "frame", "atom_id").agg(F.count(F.lit(1)).alias("n"))
    merged = jobs.merged_trajectory(spark, f"{out}/table")
    assert merged.agg(F.sum("n_deliveries")).collect()[0][0] == raw.count()
    assert len(first) == want.count()


def test_rmsd_when_earlier_frames_arrive_later(spark, small):
    src = _landing(small, 4, "newest first")
    got = jobs.stream_rmsd_atoms(spark, src, max_files_per_trigger=1).toPandas()
    want = analysis.rmsd_atoms(spark, small).toPandas()
    assert len(want) > 0
    assert_same_rows(got, want, rel=1e-7, abs_tol=1e-9)


def test_hydrogen_bonds_when_frames_arrive_in_pieces(spark, small):
    src = _landing(small, 4, "shuffled")
    got = jobs.stream_hydrogen_bonds(spark, src, max_files_per_trigger=1).toPandas()
    want = analysis.hydrogen_bonds(spark, small).toPandas()
    assert len(want) > 0
    assert_same_rows(got, want, rel=1e-9, abs_tol=1e-9)


def test_rmsd_reference_without_selected_atoms_arrives_last(spark, small):
    # altered copy of the small tables: one run's first frame loses its CA atoms
    # and arrives alone in the last batch
    import pyarrow.compute as pc

    coords = pq.read_table(f"{small}/coords.parquet")
    atoms = pq.read_table(f"{small}/atoms.parquet", columns=["system_id", "atom_id", "atom_name"]).to_pylist()
    runs = pq.read_table(f"{small}/runs.parquet", columns=["run_id", "system_id"]).to_pylist()
    ca = {(a["system_id"], a["atom_id"]) for a in atoms if a["atom_name"].strip() == "CA"}
    system_of = {r["run_id"]: r["system_id"] for r in runs}
    run = min(system_of)
    first = pc.min(pc.filter(coords["frame"], pc.equal(coords["run_id"], run))).as_py()
    rows = coords.to_pylist()
    late = [r for r in rows if r["run_id"] == run and r["frame"] == first and (system_of[run], r["atom_id"]) not in ca]
    rest = [r for r in rows if not (r["run_id"] == run and r["frame"] == first)]
    assert late
    folder = tempfile.mkdtemp(prefix="mdspark-test-landing-")
    import os
    os.makedirs(f"{folder}/coords.parquet")
    rest.sort(key=lambda r: -r["frame"])
    step = -(-len(rest) // 3)
    for i in range(3):
        pq.write_table(pa.Table.from_pylist(rest[i * step:(i + 1) * step], coords.schema),
                       f"{folder}/coords.parquet/part-{i:03d}.parquet")
    pq.write_table(pa.Table.from_pylist(late, coords.schema), f"{folder}/coords.parquet/part-003.parquet")
    pq.write_table(pa.Table.from_pylist(rest + late, coords.schema), f"{folder}/whole.parquet")
    for name in ("runs", "atoms", "systems"):
        shutil.copy(f"{small}/{name}.parquet", f"{folder}/{name}.parquet")
    got = jobs.stream_rmsd_atoms(spark, folder, max_files_per_trigger=1).toPandas()
    table_dir = tempfile.mkdtemp(prefix="mdspark-test-table-")
    for name in ("runs", "atoms", "systems"):
        shutil.copy(f"{small}/{name}.parquet", f"{table_dir}/{name}.parquet")
    shutil.copy(f"{folder}/whole.parquet", f"{table_dir}/coords.parquet")
    want = analysis.rmsd_atoms(spark, table_dir).toPandas()
    assert want[want["run_id"] == run]["rmsd"].isna().all()
    assert_same_rows(got, want, rel=1e-7, abs_tol=1e-9)


@pytest.mark.parametrize("written", [False, True])
def test_rmsd_restarts_after_a_crash_inside_a_batch(spark, small, monkeypatch, written):
    src, out = _landing(small, 3, "newest first"), tempfile.mkdtemp(prefix="mdspark-test-restart-")
    append = store.append_batch

    def crash(df, path, batch_id):
        last = batch_id == 1 and path.endswith("/rmsd")
        if written or not last:
            append(df, path, batch_id)
        if last:
            raise RuntimeError("stopped for the test")

    monkeypatch.setattr(store, "append_batch", crash)
    for _ in range(2):
        with pytest.raises(Exception, match="stopped for the test"):
            jobs.stream_rmsd_atoms(spark, src, out_dir=out, max_files_per_trigger=1)
    monkeypatch.setattr(store, "append_batch", append)
    got = jobs.stream_rmsd_atoms(spark, src, out_dir=out, max_files_per_trigger=1).toPandas()
    assert_same_rows(got, analysis.rmsd_atoms(spark, small).toPandas(), rel=1e-7, abs_tol=1e-9)


def test_streamed_files_give_each_file_once_also_after_a_restart(spark, small, tmp_path):
    cols = ["file_id", "frame", "atom_id", "x", "y", "z", "time_ps"]
    want = files.ingest_trajectory_files(spark, small).select(*cols)
    for _ in range(2):
        got = jobs.stream_trajectory_files(spark, small, out_dir=str(tmp_path)).select(*cols)
        assert got.count() == want.count() > 0
        assert got.exceptAll(want).count() == 0


def test_a_long_log_is_read_from_few_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MERGE", 3)
    path, schema = str(tmp_path / "log"), "run_id bigint, frame int"
    for bid in range(20):
        store.append_batch(spark.createDataFrame([(1, bid), (2, bid)], schema), path, bid)
        if bid in (8, 13):  # a replayed batch
            store.append_batch(spark.createDataFrame([(1, bid), (2, bid)], schema), path, bid)
    live = store.live_spans(spark, path)
    assert [s.first for s in live[1:]] == [s.last + 1 for s in live[:-1]] and live[-1].last == 19
    assert len(live) <= 6
    rows = sorted((r["batch_id"], r["run_id"], r["frame"]) for r in store.read_changes(spark, path, schema).collect())
    assert rows == sorted((b, r, b) for b in range(20) for r in (1, 2))
    assert store.read_changes(spark, path, schema, before=5).agg(F.max("frame")).first()[0] == 4
    # A merged folder that was never finished doesn't count; its parts do.
    (tmp_path / "log" / f"span={live[0].level}-{live[0].first}-{live[0].last}" / "_SUCCESS").unlink()
    assert store.read_changes(spark, path, schema).count() == 40


def test_streams_agree_with_tables_while_their_logs_are_merged(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MERGE", 2)
    src = _landing(small, 7, "shuffled")
    bonds = jobs.stream_hydrogen_bonds(spark, src, str(tmp_path / "bonds"), max_files_per_trigger=1).toPandas()
    assert_same_rows(bonds, analysis.hydrogen_bonds(spark, small).toPandas(), rel=1e-9, abs_tol=1e-9)
    assert len(store.live_spans(spark, f"{tmp_path}/bonds/rows")) <= 4
    average = jobs.stream_average_structure(spark, src, str(tmp_path / "average"), max_files_per_trigger=1).toPandas()
    want = structure.average_structure(T.dedup(spark.read.parquet(f"{small}/coords.parquet"), None)).toPandas()
    assert_same_rows(average, want[average.columns], key=["run_id", "atom_id"], rel=1e-6, abs_tol=1e-6)


def test_streamed_times_follow_the_stated_byte_order(spark, tmp_path):
    # A made-up trajectory file with times as the format prescribes, and one that holds no positions.
    body = netcdf.write_trajectory(np.zeros((2, 1, 3)), np.array([0.5, 1.5]))
    rows = [(1, 1, "a/r_md.0.nc", body), (2, 1, "a/r_md.5.nc", body.replace(b"coordinates", b"coordinatez"))]
    table = spark.createDataFrame([(i, t, n, bytearray(b)) for i, t, n, b in rows], "file_id bigint, topology_file_id bigint, file_name string, body binary")
    table.write.parquet(f"{tmp_path}/in/trajectory_files.parquet")
    got = jobs.stream_trajectory_files(spark, f"{tmp_path}/in", f"{tmp_path}/out", time_byte_order="big").collect()
    assert sorted((r["file_id"], r["frame"], r["time_ps"]) for r in got) == [(1, 1, 0.5), (1, 2, 1.5)]
    held = store.read_changes(spark, f"{tmp_path}/out/quarantine", "file_id bigint, reason string").collect()
    assert [(r["file_id"], r["reason"]) for r in held] == [(2, "holds no coordinates")]
