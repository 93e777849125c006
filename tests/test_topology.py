"""Topology text parsing: sections, fixed-width fields, validation."""

from __future__ import annotations

from mdspark.sources import topology as topo

# An invented topology: one five-atom residue and one water, with touching
# four-character names, a comment line and CRLF line ends.
GOOD = "\r\n".join([
    "%VERSION  VERSION_STAMP = V0001.000",
    "%FLAG POINTERS",
    "%FORMAT(10I8)",
    "       8       0       0       0       0       0       0       0       0       0",
    "       0       2",
    "%FLAG RESIDUE_LABEL",
    "%FORMAT(20a4)",
    "ARG WAT ",
    "%FLAG ATOM_NAME",
    "%COMMENT names as written",
    "%FORMAT(20a4)",
    "N   CA  NH1 HH11HH12O   H1  H2  ",
    "%FLAG MASS",
    "%FORMAT(5E16.8)",
    "  1.40100000E+01  1.20100000E+01  1.40100000E+01  1.00800000E+00  1.00800000E+00",
    "  1.60000000E+01  1.00800000E+00  1.00800000E+00",
    "%FLAG RESIDUE_POINTER",
    "%FORMAT(10I8)",
    "       1       6",
    "%FLAG ATOMS_PER_MOLECULE",
    "%FORMAT(10I8)",
    "       5       3",
    "%FLAG BOX_DIMENSIONS",
    "%FORMAT(5E16.8)",
    "  9.00000000E+01  6.50000000E+00  4.25000000E+00  1.75000000E+00",
    "",
])
CUT = GOOD[: GOOD.index("%FLAG MASS") + 60]
BAD_MOLECULES = GOOD.replace("       5       3", "       5       2")


def _files(spark):
    return spark.createDataFrame(
        [(1, "/landing/a/topology/a.prmtop", GOOD), (2, "/landing/a/topology/a (1).prmtop", GOOD),
         (3, "/landing/b/topology/b.prmtop", CUT), (4, "/landing/c/topology/c.prmtop", BAD_MOLECULES)],
        "file_id bigint, file_name string, body string",
    )


def test_atoms_of_valid_files(spark):
    atoms = topo.ingest_topology(_files(spark))
    got = sorted(tuple(r) for r in atoms.filter("file_id = 1").collect())
    assert got == [
        (1, 1, "N", "ARG", 1, 1, 14.01), (1, 2, "CA", "ARG", 1, 1, 12.01), (1, 3, "NH1", "ARG", 1, 1, 14.01),
        (1, 4, "HH11", "ARG", 1, 1, 1.008), (1, 5, "HH12", "ARG", 1, 1, 1.008), (1, 6, "O", "WAT", 2, 2, 16.0),
        (1, 7, "H1", "WAT", 2, 2, 1.008), (1, 8, "H2", "WAT", 2, 2, 1.008),
    ]
    assert sorted({r["file_id"] for r in atoms.collect()}) == [1, 2]


def test_invalid_files_are_listed_with_a_reason(spark):
    bad = {r["file_id"]: r["reason"] for r in topo.topology_problems(_files(spark)).collect()}
    assert set(bad) == {3, 4}
    assert "ATOMS_PER_MOLECULE" in bad[4]


def test_spans_and_box(spark):
    parsed = topo.valid_files(_files(spark)).filter("file_id = 1")
    assert [tuple(r) for r in topo.residue_spans(parsed).orderBy("res_id").collect()] == [
        (1, 1, "ARG", 1, 5, 5), (1, 2, "WAT", 6, 8, 3)]
    assert [tuple(r) for r in topo.molecule_spans(parsed).orderBy("mol_id").collect()] == [
        (1, 1, 1, 5, 5), (1, 2, 6, 8, 3)]
    assert [tuple(r) for r in topo.topology_box(parsed).collect()] == [(1, 6.5, 4.25, 1.75)]
