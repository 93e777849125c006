"""AMBER topology (prmtop) text to typed tables, as a Spark job.

A topology is a text of sections, each starting ``%FLAG <NAME>`` and
``%FORMAT(<count><type><width>...)``, followed by fixed-width fields.  Fields
can touch (``HH11HH12``), so lines are cut by width, never split on white
space.  The parse runs on executors over a table of uploaded files
``(file_id, file_name, body)``: each file's sections become arrays, one row
per section, then per file; atoms, residues and molecules are exploded from
those arrays.  Work grows with the total topology size, never with the
number of frames, and no file passes through the driver.

Sections read (POINTERS item 1 is the atom count, item 12 the residue count):

    POINTERS, ATOM_NAME, MASS, RESIDUE_LABEL, RESIDUE_POINTER   required
    ATOMS_PER_MOLECULE, BOX_DIMENSIONS                          optional

A file is *valid* when every required section is present, ATOM_NAME and MASS
hold exactly the atom count of values, RESIDUE_LABEL and RESIDUE_POINTER the
residue count, all numbers parse, and ATOMS_PER_MOLECULE (when present) sums
to the atom count.  ``%COMMENT`` lines and carriage returns are ignored, and
sections may come in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REQUIRED = ("POINTERS", "ATOM_NAME", "MASS", "RESIDUE_LABEL", "RESIDUE_POINTER")
OPTIONAL = ("ATOMS_PER_MOLECULE", "BOX_DIMENSIONS")
NUMERIC = {"POINTERS": "int", "MASS": "double", "RESIDUE_POINTER": "int", "ATOMS_PER_MOLECULE": "int", "BOX_DIMENSIONS": "double"}
# Field widths of the sections read, used when a section lacks a %FORMAT line.
DEFAULT_WIDTH = {
    "POINTERS": 8,
    "ATOM_NAME": 4,
    "MASS": 16,
    "RESIDUE_LABEL": 4,
    "RESIDUE_POINTER": 8,
    "ATOMS_PER_MOLECULE": 8,
    "BOX_DIMENSIONS": 16,
    "CHARGE": 16,
}
_WANTED = REQUIRED + OPTIONAL


def sections(files: DataFrame, wanted: tuple[str, ...] = _WANTED) -> DataFrame:
    """``(file_id, section, fields)``: the raw fixed-width fields of each wanted section."""
    body = F.regexp_replace(F.col("body"), "\r", "")
    chunks = files.select("file_id", F.posexplode(F.split(body, "%FLAG ")).alias("pos", "chunk")).filter(
        F.col("pos") > 0
    )
    name = F.trim(F.substring_index(F.col("chunk"), "\n", 1))
    chunks = chunks.select("file_id", name.alias("section"), "chunk").filter(F.col("section").isin(*wanted))
    fmt_width = F.regexp_extract(F.col("chunk"), r"%FORMAT\(\d*[A-Za-z](\d+)", 1)
    default = F.create_map(*[x for k, v in DEFAULT_WIDTH.items() for x in (F.lit(k), F.lit(v))])
    width = F.when(fmt_width != "", fmt_width.cast("int")).otherwise(default[F.col("section")])
    lines = F.filter(
        F.slice(F.split(F.col("chunk"), "\n"), 2, 1 << 30),
        lambda ln: (F.length(ln) > 0) & ~ln.startswith("%"),
    )
    fields = F.flatten(
        F.transform(
            lines,
            lambda ln: F.transform(
                F.sequence(F.lit(0), F.ceil(F.length(ln) / F.col("width")).cast("int") - 1),
                lambda k: F.substring(ln, k * F.col("width") + 1, F.col("width")),
            ),
        )
    )
    return chunks.withColumn("width", width).select("file_id", "section", fields.alias("fields"))


def _parsed(arr: Column, kind: str) -> Column:
    return F.transform(arr, lambda v: F.trim(v).try_cast(kind))


def _all_parse(arr: Column) -> Column:
    return F.coalesce(F.forall(arr, lambda v: v.isNotNull()), F.lit(False))


def per_file(files: DataFrame) -> DataFrame:
    """One row per uploaded file with its sections as typed arrays and checks.

    Columns: ``file_id, file_name, n_atoms, n_residues, names, masses,
    res_labels, res_pointers, mol_sizes, box, valid, reason``.
    """
    secs = sections(files)
    pivot = secs.groupBy("file_id").agg(
        *[F.first(F.when(F.col("section") == s, F.col("fields")), ignorenulls=True).alias(s) for s in _WANTED]
    )
    df = files.select("file_id", "file_name").join(pivot, "file_id", "left")
    ptr = _parsed(F.col("POINTERS"), "int")
    df = df.select(
        "file_id",
        "file_name",
        ptr.alias("pointers"),
        F.transform("ATOM_NAME", lambda v: F.regexp_replace(v, " ", "")).alias("names"),
        _parsed(F.col("MASS"), "double").alias("masses"),
        F.transform("RESIDUE_LABEL", lambda v: F.regexp_replace(F.substring(v, 1, 3), " ", "")).alias("res_labels"),
        _parsed(F.col("RESIDUE_POINTER"), "int").alias("res_pointers"),
        _parsed(F.col("ATOMS_PER_MOLECULE"), "int").alias("mol_sizes"),
        _parsed(F.col("BOX_DIMENSIONS"), "double").alias("box"),
    )
    n_atoms = F.get(F.col("pointers"), 0)
    n_res = F.get(F.col("pointers"), 11)
    df = df.withColumns({"n_atoms": n_atoms, "n_residues": n_res})
    size = F.size
    checks = [
        (F.col("pointers").isNull(), "missing POINTERS"),
        (size("pointers") < 12, "POINTERS has fewer than 12 items"),
        (~_all_parse(F.slice("pointers", 1, 12)), "POINTERS does not parse"),
        (F.col("names").isNull(), "missing ATOM_NAME"),
        (F.col("masses").isNull(), "missing MASS"),
        (F.col("res_labels").isNull(), "missing RESIDUE_LABEL"),
        (F.col("res_pointers").isNull(), "missing RESIDUE_POINTER"),
        (size("names") != F.col("n_atoms"), "ATOM_NAME length differs from the atom count"),
        (size("masses") != F.col("n_atoms"), "MASS length differs from the atom count"),
        (~_all_parse(F.col("masses")), "MASS does not parse"),
        (size("res_labels") != F.col("n_residues"), "RESIDUE_LABEL length differs from the residue count"),
        (size("res_pointers") != F.col("n_residues"), "RESIDUE_POINTER length differs from the residue count"),
        (~_all_parse(F.col("res_pointers")), "RESIDUE_POINTER does not parse"),
        (
            F.col("mol_sizes").isNotNull()
            & (~_all_parse(F.col("mol_sizes")) | (F.aggregate("mol_sizes", F.lit(0).cast("bigint"), lambda acc, v: acc + v) != F.col("n_atoms"))),
            "ATOMS_PER_MOLECULE does not sum to the atom count",
        ),
    ]
    reason = None
    for cond, text in reversed(checks):
        c = F.coalesce(cond, F.lit(True))
        reason = F.when(c, F.lit(text)) if reason is None else F.when(c, F.lit(text)).otherwise(reason)
    return df.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def topology_problems(files: DataFrame) -> DataFrame:
    """``(file_id, file_name, reason)`` of files that cannot be ingested."""
    return per_file(files).filter(~F.col("valid")).select("file_id", "file_name", "reason")


def valid_files(files: DataFrame) -> DataFrame:
    return per_file(files).filter(F.col("valid"))


def residue_spans(parsed: DataFrame) -> DataFrame:
    """``(file_id, res_id, res_name, first_atom, last_atom, n_atoms)``.

    The last atom of residue i is the next pointer minus one; the last
    residue ends at the atom count.
    """
    spans = parsed.select(
        "file_id",
        "n_atoms",
        F.posexplode(
            F.transform(
                "res_pointers",
                lambda p, i: F.struct(
                    p.alias("first_atom"),
                    F.coalesce(F.get(F.col("res_pointers"), i + 1) - 1, F.col("n_atoms")).alias("last_atom"),
                    F.get(F.col("res_labels"), i).alias("res_name"),
                ),
            )
        ).alias("pos", "r"),
    )
    return spans.select(
        "file_id",
        (F.col("pos") + 1).cast("int").alias("res_id"),
        F.col("r.res_name").alias("res_name"),
        F.col("r.first_atom").alias("first_atom"),
        F.col("r.last_atom").alias("last_atom"),
        (F.col("r.last_atom") - F.col("r.first_atom") + 1).cast("int").alias("n_atoms"),
    )


def molecule_spans(parsed: DataFrame) -> DataFrame:
    """``(file_id, mol_id, first_atom, last_atom, n_atoms)`` from molecule sizes.

    A running sum over each file's molecules (a window per file: the size
    of one topology, independent of the trajectory).
    """
    mols = parsed.filter(F.col("mol_sizes").isNotNull()).select(
        "file_id", F.posexplode("mol_sizes").alias("pos", "n_atoms")
    )
    w = Window.partitionBy("file_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum("n_atoms").over(w), F.lit(0)) + 1
    return mols.select(
        "file_id",
        (F.col("pos") + 1).cast("int").alias("mol_id"),
        first.cast("int").alias("first_atom"),
        (first + F.col("n_atoms") - 1).cast("int").alias("last_atom"),
        F.col("n_atoms").cast("int").alias("n_atoms"),
    )


def _spread(spans: DataFrame, id_col: str, extra: list[str]) -> DataFrame:
    """One row per atom covered by each span (a range join as explode)."""
    ok = spans.filter(F.col("first_atom") <= F.col("last_atom"))
    return ok.select(
        "file_id", id_col, *extra, F.explode(F.sequence("first_atom", "last_atom")).alias("atom_id")
    )


def topology_box(parsed: DataFrame) -> DataFrame:
    """``(file_id, box_x, box_y, box_z)``: fields 2-4 of BOX_DIMENSIONS."""
    return parsed.filter(F.col("box").isNotNull() & (F.size("box") >= 4)).select(
        "file_id",
        F.get(F.col("box"), 1).alias("box_x"),
        F.get(F.col("box"), 2).alias("box_y"),
        F.get(F.col("box"), 3).alias("box_z"),
    )


def topology_atoms(parsed: DataFrame) -> DataFrame:
    """``(file_id, atom_id, atom_name, res_name, res_id, mol_id, mass)``.

    Residue and molecule numbers come from exploding their spans to atoms
    and joining on ``(file_id, atom_id)``; mol_id is null when the file has
    no molecule section.
    """
    atoms = parsed.select(
        "file_id", F.posexplode(F.arrays_zip(F.col("names").alias("n"), F.col("masses").alias("m"))).alias("pos", "a")
    ).select(
        "file_id",
        (F.col("pos") + 1).cast("int").alias("atom_id"),
        F.col("a.n").alias("atom_name"),
        F.col("a.m").alias("mass"),
    )
    res = _spread(residue_spans(parsed), "res_id", ["res_name"])
    mol = _spread(molecule_spans(parsed), "mol_id", [])
    return (
        atoms.join(res, ["file_id", "atom_id"], "left")
        .join(mol, ["file_id", "atom_id"], "left")
        .select("file_id", "atom_id", "atom_name", "res_name", "res_id", "mol_id", "mass")
    )


def atom_charges(files: DataFrame) -> DataFrame:
    """``(file_id, charges)`` of the valid files whose CHARGE section has a number for each atom.

    Charges are as stored: their products over distances in Ångström are
    energies in kcal/mol.
    """
    stored = sections(files, ("CHARGE",)).select("file_id", _parsed(F.col("fields"), "double").alias("charges"))
    return valid_files(files).select("file_id", "n_atoms").join(stored, "file_id").filter(
        (F.size("charges") == F.col("n_atoms")) & _all_parse(F.col("charges"))
    ).select("file_id", "charges")


def ingest_topology(files: DataFrame) -> DataFrame:
    """Every valid uploaded topology as one typed row per atom."""
    return topology_atoms(valid_files(files))
