"""Water bridges: residues held together by chains of hydrogen bonds through water."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mdspark.operators.select import water_predicate
from mdspark.session import stored

PAIR = ["run_id", "frame", "res_a", "res_b"]


def water_donors(atoms: DataFrame) -> DataFrame:
    """``(system_id, h_id, donor_id)``: each water's O for its hydrogens."""
    water = atoms.filter(water_predicate()).select("system_id", "res_id", "atom_id", F.substring(F.trim("atom_name"), 1, 1).alias("element"))
    hydrogen = water.filter("element = 'H'").select("system_id", "res_id", F.col("atom_id").alias("h_id"))
    oxygen = water.filter("element = 'O'").select("system_id", "res_id", F.col("atom_id").alias("donor_id"))
    return hydrogen.join(oxygen, ["system_id", "res_id"]).select("system_id", "h_id", "donor_id")


def residue_links(bonds: DataFrame, labels: DataFrame) -> DataFrame:
    """``(run_id, frame, here, there, here_water, there_water)``: bonded residues, both ways round.

    ``labels`` gives ``(run_id, atom_id, res_id, water)``.
    """
    ends = bonds.select("run_id", "frame", "acceptor_id", "donor_id")
    for atom, place in (("acceptor_id", "here"), ("donor_id", "there")):
        named = labels.select("run_id", F.col("atom_id").alias(atom), F.col("res_id").alias(place), F.col("water").alias(f"{place}_water"))
        ends = ends.join(named, ["run_id", atom])
    # Both ways come from one row, so the bonds are searched once.
    ways = [F.struct(*[F.col(source).alias(name) for source, name in zip((a, b, f"{a}_water", f"{b}_water"), ("here", "there", "here_water", "there_water"))])
            for a, b in (("here", "there"), ("there", "here"))]
    return ends.filter("here <> there").select("run_id", "frame", F.explode(F.array(*ways)).alias("way")).select("run_id", "frame", "way.*").distinct()


def water_bridges(links: DataFrame, most: int = 3) -> DataFrame:
    """Pairs of residues that up to ``most`` waters in a row connect, per frame.

    Returns ``(run_id, frame, res_a, res_b, n_waters, n_bridges)``: the length
    of the shortest bridge, and how many series of that many waters there are.
    Chains grow by one water per join on ``(run_id, frame, residue)``.  A water
    has room for a few bonds only, so they stay few.
    """
    links = stored(links, "residue-links")
    at = ["run_id", "frame", "last"]
    onward = links.filter("here_water").withColumnRenamed("here", "last")
    chains = links.filter("not here_water and there_water").select(
        "run_id", "frame", F.col("here").alias("res_a"), F.col("there").alias("last"), F.array("there").alias("waters"))
    found = None
    for length in range(1, most + 1):
        ended = chains.join(onward.filter("not there_water"), at).filter("res_a < there")
        ended = ended.groupBy("run_id", "frame", "res_a", F.col("there").alias("res_b")).agg(F.count(F.lit(1)).alias("n_bridges"))
        ended = ended.select(*PAIR, F.lit(length).alias("n_waters"), "n_bridges")
        found = ended if found is None else found.unionByName(ended)
        if length < most:
            grown = chains.join(onward.filter("there_water"), at).filter(~F.array_contains("waters", F.col("there")))
            chains = stored(grown.select("run_id", "frame", "res_a", F.col("there").alias("last"), F.array_append("waters", F.col("there")).alias("waters")), "water-chains")
    return found.groupBy(*PAIR).agg(F.min("n_waters").alias("n_waters"), F.min_by("n_bridges", "n_waters").alias("n_bridges"))
