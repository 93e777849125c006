"""NetCDF trajectory files: decoder round trip and the Spark ingestion job."""

from __future__ import annotations

import numpy as np
import pytest

from mdspark.sources import netcdf, trajectory


@pytest.mark.parametrize("version", [1, 2])
def test_round_trip(version):
    # made-up trajectory: random positions
    rng = np.random.default_rng(version)
    xyz = rng.normal(size=(7, 5, 3)).astype(np.float32)
    time = np.arange(7, dtype=np.float32) * 2.5
    body = netcdf.write_trajectory(xyz, time, version)
    coords, t = netcdf.decode_coordinates(body, "big")
    assert np.array_equal(coords, xyz.astype(np.float64))
    assert np.array_equal(t, time.astype(np.float64))
    assert netcdf.file_summary(body) == (7, 5, True)


def test_cut_off_and_garbage_files():
    body = netcdf.write_trajectory(np.zeros((3, 4, 3), dtype=np.float32))
    assert netcdf.file_summary(body[:-5]) == (3, 4, False)
    with pytest.raises(netcdf.FormatError):
        netcdf.decode_coordinates(body[:-5])
    assert netcdf.file_summary(b"not a netcdf file") == (None, None, False)


@pytest.mark.parametrize("step", [10.0, 0.1])
def test_time_is_little_endian_by_default(step):
    body = bytearray(netcdf.write_trajectory(np.zeros((3, 2, 3), dtype=np.float32), np.array([0, 10, 20], np.float32)))
    header = netcdf.parse_header(bytes(body))
    var = header.variables["time"]
    for k in range(3):
        at = var.begin + k * header.recsize
        body[at:at + 4] = np.array([step * k], dtype="<f4").tobytes()
    assert list(netcdf.decode_coordinates(bytes(body))[1]) == [float(np.float32(step * k)) for k in range(3)]


def test_ingestion_numbers_frames_from_file_names(spark):
    # made-up trajectory files: random positions under landing-style names, one cut short
    rng = np.random.default_rng(5)
    a = rng.normal(size=(10, 3, 3)).astype(np.float32)
    b = rng.normal(size=(4, 3, 3)).astype(np.float32)
    cut = netcdf.write_trajectory(a)[:-20]
    files = spark.createDataFrame(
        [(1, 9, "/landing/x/traj/xr1_md.0000.nc", bytearray(netcdf.write_trajectory(a))),
         (2, 9, "/landing/x/traj/xr1_md.0010.nc", bytearray(netcdf.write_trajectory(b, version=2))),
         (3, None, "/landing/x/traj/xr1_md.0020.nc", bytearray(cut))],
        "file_id bigint, topology_file_id bigint, file_name string, body binary",
    )
    rows = trajectory.ingest_trajectory_files(files).collect()
    assert len(rows) == 10 * 3 + 4 * 3
    frames = {r["file_id"]: sorted({r2["frame"] for r2 in rows if r2["file_id"] == r["file_id"]}) for r in rows}
    assert frames[1] == list(range(1, 11)) and frames[2] == list(range(11, 15))
    got = {(r["frame"], r["atom_id"]): (r["x"], r["y"], r["z"]) for r in rows if r["file_id"] == 2}
    assert got[(12, 3)] == tuple(float(v) for v in b[1, 2])
    meta = {r["file_id"]: tuple(r)[2:] for r in trajectory.trajectory_file_frames(files).collect()}
    assert meta[1] == ("xr1", 1, 10, 3, True)
    assert meta[3] == ("xr1", 21, 10, 3, False)
    assert {r["file_id"] for r in trajectory.unreadable_files(files).collect()} == {3}
