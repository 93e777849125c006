"""Command line: run one job on a topology file and its trajectory directory.

    spark-submit --py-files mdspark.zip mdspark/cli.py JOB TOPOLOGY TRAJECTORY_DIR OUT_DIR [name=value ...]
    python -m mdspark JOB TOPOLOGY TRAJECTORY_DIR OUT_DIR [name=value ...]

``JOB`` is one of the jobs over uploads in ``mdspark.plans.files`` (see
``--list``), for example ``files_rmsd_atoms`` or ``files_auto_image_pdb``.
Jobs that write text output (series, tables, PDB frames, bond lists) write
it to ``OUT_DIR``; the others write their result table to ``OUT_DIR`` as
Parquet.  ``name=value`` pairs set job parameters (``atom_name=CA``,
``i=1 j=10``, ``mask=@CA,N``).

Checkpoints and intermediate tables go to ``spark.checkpoint.dir``, which a
cluster must set to storage every executor can reach; ``--work-dir`` sets
it when the session has none.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from mdspark.plans import files
from mdspark.session import build_session
from mdspark.sources.uploads import TRAJECTORY_GLOB, UploadFiles

JOBS = (
    "load_trajectory",
    "files_mask",
    "files_average_structure",
    "files_distance",
    "files_angle",
    "files_rmsd_atoms",
    "files_rmsd_residues",
    "files_dihedrals",
    "files_hydrogen_bonds",
    "files_auto_image_pdb",
    "files_imaged_extent",
    "export_dry_trajectory",
    "ingest_topology",
    "topology_validation",
    "residue_spans",
    "molecule_spans",
    "topology_box",
    "trajectory_file_frames",
    "ingest_trajectory_files",
    "check_atom_counts",
    "concat_trajectories",
)


def parse_value(text: str):
    """``none`` -> None, ``true``/``false`` -> bool, then int, float, or the text."""
    low = text.strip().lower()
    if low == "none":
        return None
    if low in ("true", "false"):
        return low == "true"
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def parse_params(pairs: list[str]) -> dict:
    out = {}
    for pair in pairs:
        name, sep, value = pair.partition("=")
        if not sep or not name:
            raise SystemExit(f"parameters are name=value, got {pair!r}")
        out[name.strip()] = parse_value(value)
    return out


def run(spark, job: str, topology: str, trajectory_dir: str, out_dir: str, params: dict,
        glob: str = TRAJECTORY_GLOB) -> None:
    """Run ``job`` on the uploads and write its output below ``out_dir``."""
    if job not in JOBS:
        raise SystemExit(f"unknown job {job!r}; one of: {', '.join(JOBS)}")
    fn = getattr(files, job)
    accepted = inspect.signature(fn).parameters
    unknown = set(params) - set(accepted) - {"spark", "data_dir"}
    if unknown:
        raise SystemExit(f"{job} takes no parameter {', '.join(sorted(unknown))}")
    source = UploadFiles(spark, topology, trajectory_dir, glob)
    if "out_dir" in accepted:
        fn(spark, source, out_dir=out_dir, **params)
    else:
        fn(spark, source, **params).write.mode("errorifexists").parquet(out_dir)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="mdspark", description="Run one trajectory job on raw uploads.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("topology", nargs="?", help="topology file (AMBER prmtop text)")
    parser.add_argument("trajectory_dir", nargs="?", help="directory of NetCDF trajectory files")
    parser.add_argument("out_dir", nargs="?", help="output folder")
    parser.add_argument("params", nargs="*", help="job parameters as name=value")
    parser.add_argument("--glob", default=TRAJECTORY_GLOB, help="trajectory file name pattern")
    parser.add_argument("--work-dir", help="checkpoint folder when spark.checkpoint.dir is unset")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(JOBS))
        return 0
    if not (args.job and args.topology and args.trajectory_dir and args.out_dir):
        parser.error("JOB, TOPOLOGY, TRAJECTORY_DIR and OUT_DIR are required")
    params = parse_params(args.params)
    spark = build_session(app_name=f"mdspark-{args.job}")
    sc = spark.sparkContext
    if args.work_dir and not sc.getConf().get("spark.checkpoint.dir", None) and not sc.getCheckpointDir():
        sc.setCheckpointDir(args.work_dir)
    run(spark, args.job, args.topology, args.trajectory_dir, args.out_dir, params, args.glob)
    return 0


if __name__ == "__main__":
    sys.exit(main())
