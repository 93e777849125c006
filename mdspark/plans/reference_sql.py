"""Reference SQL (DuckDB dialect) stating what the table jobs return.

Each constant is an independent statement of one job's result over the
same tables, registered as views under their own names (``coords``,
``runs``, ``atoms``, ``systems``).  They are written for clarity, not speed:
hydrogen bonds and pair searches compare all pairs of a frame, which is
what the grid join in the Spark jobs must reproduce.  Parameters are the
jobs' defaults.
"""

from __future__ import annotations

from mdspark.plans.upload_sql import UPLOAD_SQL

# Deduplicated coordinates, the run dimension, the topology and the
# labelled trajectory shared by the statements below.
_DEDUP = """dc AS (
  SELECT run_id, frame, atom_id, any_value(x) AS x, any_value(y) AS y, any_value(z) AS z
  FROM coords GROUP BY run_id, frame, atom_id)"""
_RUNS = """r AS (SELECT run_id, any_value(system_id) AS system_id FROM runs GROUP BY run_id)"""
_ATOMS = """a AS (
  SELECT system_id, atom_id, trim(any_value(atom_name)) AS atom_name, any_value(res_name) AS res_name,
         any_value(res_id) AS res_id, any_value(mol_id) AS mol_id, any_value(mass) AS mass
  FROM atoms GROUP BY system_id, atom_id)"""
_LABELLED = f"""WITH {_DEDUP}, {_RUNS}, {_ATOMS},
lab AS (
  SELECT dc.run_id, dc.frame, dc.atom_id, a.atom_name, a.res_name, a.res_id, a.mol_id, a.mass,
         dc.x, dc.y, dc.z, r.system_id
  FROM dc JOIN r ON dc.run_id = r.run_id
          JOIN a ON a.system_id = r.system_id AND a.atom_id = dc.atom_id)"""
_MASKED_COLS = "run_id, frame, atom_id, atom_name, res_name, res_id, x, y, z"


def _finite(*cols: str) -> str:
    return " AND ".join(f"isfinite({c})" for c in cols)


def _angle_deg(a: str, b: str, c: str) -> str:
    """Angle at vertex b of points given as column prefixes (``<p>x``...)."""
    ba = [f"({a}{k} - {b}{k})" for k in "xyz"]
    bc = [f"({c}{k} - {b}{k})" for k in "xyz"]
    dot = " + ".join(f"{u} * {v}" for u, v in zip(ba, bc))
    den = f"(sqrt({' + '.join(f'{u} * {u}' for u in ba)}) * sqrt({' + '.join(f'{v} * {v}' for v in bc)}))"
    ok = _finite(*[f"{p}{k}" for p in (a, b, c) for k in "xyz"])
    return (
        f"CASE WHEN {ok} AND {den} > 0 THEN degrees(acos(greatest(-1.0, least(1.0, ({dot}) / {den})))) END"
    )


def _torsion_deg(a: str, b: str, c: str, d: str) -> str:
    b1 = [f"({b}{k} - {a}{k})" for k in "xyz"]
    b2 = [f"({c}{k} - {b}{k})" for k in "xyz"]
    b3 = [f"({d}{k} - {c}{k})" for k in "xyz"]

    def cross(u, v):
        return [f"({u[1]} * {v[2]} - {u[2]} * {v[1]})", f"({u[2]} * {v[0]} - {u[0]} * {v[2]})",
                f"({u[0]} * {v[1]} - {u[1]} * {v[0]})"]

    n1, n2 = cross(b1, b2), cross(b2, b3)
    y = f"(sqrt({' + '.join(f'{u} * {u}' for u in b2)}) * ({' + '.join(f'{u} * {v}' for u, v in zip(b1, n2))}))"
    x = f"({' + '.join(f'{u} * {v}' for u, v in zip(n1, n2))})"
    ok = _finite(*[f"{p}{k}" for p in (a, b, c, d) for k in "xyz"])
    t = f"degrees(atan2({y}, {x}))"
    return f"CASE WHEN {ok} AND NOT ({x} = 0 AND {y} = 0) THEN (CASE WHEN {t} = -180 THEN 180.0 ELSE {t} END) + 0.0 END"


def _dist(a: str, b: str) -> str:
    return f"sqrt({' + '.join(f'({a}{k} - {b}{k}) * ({a}{k} - {b}{k})' for k in 'xyz')})"


CLEAN_RUNS = """
WITH r AS (
  SELECT run_id, any_value(system_id) AS system_id, any_value(label) AS label, any_value(dt_ps) AS dt_ps,
         any_value(temperature_k) AS temperature_k, any_value(started_at) AS started_at
  FROM runs GROUP BY run_id),
s AS (SELECT system_id, any_value(name) AS name, any_value(kind) AS kind, any_value(n_atoms) AS n_atoms,
             any_value(box_x) AS box_x, any_value(box_y) AS box_y, any_value(box_z) AS box_z
      FROM systems GROUP BY system_id)
SELECT r.run_id, r.system_id, trim(r.label) AS label, r.dt_ps, r.temperature_k, r.started_at,
       trim(s.name) AS system_name, s.kind, s.n_atoms,
       CASE WHEN s.system_id IS NULL THEN NULL
            ELSE s.box_x IS NOT NULL AND s.box_y IS NOT NULL AND s.box_z IS NOT NULL END AS has_box
FROM r LEFT JOIN s ON r.system_id = s.system_id
"""

ATTACH_TOPOLOGY = f"""{_LABELLED}
SELECT run_id, frame, atom_id, atom_name, res_name, res_id, mol_id, mass, x, y, z FROM lab
"""

SORT_TRAJECTORY = f"""WITH {_DEDUP}
SELECT run_id, frame, atom_id, x, y, z FROM dc ORDER BY run_id, frame, atom_id
"""

MASK_ATOMS = f"{_LABELLED}\nSELECT {_MASKED_COLS} FROM lab WHERE atom_name IN ('CA', 'N')\n"
MASK_RESIDUES = f"{_LABELLED}\nSELECT {_MASKED_COLS} FROM lab WHERE trim(res_name) IN ('GLY', 'ALA', 'PRO')\n"
MASK_RANGE = f"{_LABELLED}\nSELECT {_MASKED_COLS} FROM lab WHERE res_id BETWEEN 2 AND 4 AND atom_name IN ('CA', 'C')\n"
SELECT_RESIDUE = f"{_LABELLED}\nSELECT {_MASKED_COLS} FROM lab WHERE res_id = 2\n"
STRIP_WATER = f"{_LABELLED}\nSELECT {_MASKED_COLS} FROM lab WHERE trim(res_name) <> 'WAT'\n"
SELECT_BACKBONE = (
    f"{_LABELLED}\nSELECT {_MASKED_COLS} FROM lab WHERE trim(res_name) <> 'WAT' AND atom_name IN ('N', 'CA', 'C')\n"
)
SELECT_POLAR = f"""{_LABELLED}
SELECT {_MASKED_COLS}, substr(atom_name, 1, 1) IN ('N', 'O') AS is_acceptor
FROM lab WHERE substr(atom_name, 1, 1) IN ('N', 'O', 'H')
"""
SELECT_LEADING = f"{_LABELLED}\nSELECT {_MASKED_COLS} FROM lab WHERE res_id <= 3\n"
PREVIEW = f"{_LABELLED}\nSELECT {_MASKED_COLS} FROM lab ORDER BY run_id, frame, atom_id LIMIT 20\n"

SELECT_FRAMES = f"""WITH {_DEDUP}
SELECT run_id, frame, atom_id, x, y, z FROM dc WHERE frame BETWEEN 2 AND 20 AND (frame - 2) % 3 = 0
"""
SELECT_ATOM = f"WITH {_DEDUP}\nSELECT run_id, frame, atom_id, x, y, z FROM dc WHERE atom_id = 5\n"

FRAME_QUALITY = f"""
WITH pa AS (
  SELECT run_id, frame, atom_id, count(*) AS n_rows,
         max(CASE WHEN isfinite(x) AND isfinite(y) AND isfinite(z) THEN 0 ELSE 1 END) AS is_nan
  FROM coords GROUP BY run_id, frame, atom_id),
pf AS (SELECT run_id, frame, count(*) AS n_present, sum(is_nan) AS n_nan, sum(n_rows) AS n_rows
       FROM pa GROUP BY run_id, frame),
{_RUNS},
s AS (SELECT system_id, any_value(n_atoms) AS n_atoms FROM systems GROUP BY system_id),
e AS (SELECT r.run_id, s.n_atoms AS n_expected FROM r LEFT JOIN s ON r.system_id = s.system_id)
SELECT pf.run_id, pf.frame, CAST(n_present AS INTEGER) AS n_present, CAST(n_expected AS INTEGER) AS n_expected,
       CAST(n_nan AS INTEGER) AS n_nan, CAST(ceil(n_rows / n_present) AS INTEGER) AS n_deliveries,
       CASE WHEN n_nan > 0 THEN 'nan' WHEN n_present < n_expected THEN 'truncated' ELSE 'complete' END AS status
FROM pf JOIN e ON pf.run_id = e.run_id
"""

FRAME_GAPS = """
WITH f AS (SELECT DISTINCT run_id, frame FROM coords),
b AS (SELECT run_id, min(frame) AS lo, max(frame) AS hi FROM f GROUP BY run_id),
c AS (SELECT run_id, CAST(unnest(range(lo + 1, hi)) AS INTEGER) AS frame FROM b)
SELECT c.run_id, c.frame FROM c ANTI JOIN f ON c.run_id = f.run_id AND c.frame = f.frame
"""

AVERAGE_STRUCTURE = f"""WITH {_DEDUP}
SELECT run_id, atom_id, avg(x) AS x, avg(y) AS y, avg(z) AS z, CAST(count(*) AS INTEGER) AS n_frames
FROM dc GROUP BY run_id, atom_id
"""

COORDINATE_EXTENT = """
SELECT run_id, atom_id, max(x) AS max_x, max(y) AS max_y, max(z) AS max_z,
       min(x) AS min_x, min(y) AS min_y, min(z) AS min_z
FROM coords WHERE isfinite(x) AND isfinite(y) AND isfinite(z)
GROUP BY run_id, atom_id
"""

CENTROID = f"""{_LABELLED}
SELECT run_id, frame, avg(x) AS x, avg(y) AS y, avg(z) AS z, CAST(count(*) AS INTEGER) AS n_atoms
FROM lab GROUP BY run_id, frame
"""

CENTER = f"""{_LABELLED}
SELECT run_id, frame, atom_id,
       x - avg(x) OVER w AS x, y - avg(y) OVER w AS y, z - avg(z) OVER w AS z
FROM lab WINDOW w AS (PARTITION BY run_id, frame)
"""

PAIR_WITH_REFERENCE = f"""WITH {_DEDUP},
rf AS (SELECT run_id, min(frame) AS ref_frame FROM dc GROUP BY run_id),
ref AS (SELECT dc.run_id, dc.atom_id, dc.x AS ref_x, dc.y AS ref_y, dc.z AS ref_z
        FROM dc JOIN rf ON dc.run_id = rf.run_id AND dc.frame = rf.ref_frame)
SELECT dc.run_id, dc.frame, dc.atom_id, dc.x, dc.y, dc.z, ref.ref_x, ref.ref_y, ref.ref_z
FROM dc JOIN ref ON dc.run_id = ref.run_id AND dc.atom_id = ref.atom_id
"""


def _picked(ids: list[int]) -> str:
    """Frames with any of the atoms, and each atom's position as p<k>x...."""
    joins = "\n".join(
        f"LEFT JOIN (SELECT run_id, frame, x AS p{k}x, y AS p{k}y, z AS p{k}z FROM dc WHERE atom_id = {i}) p{k} "
        f"ON p{k}.run_id = f.run_id AND p{k}.frame = f.frame"
        for k, i in enumerate(ids)
    )
    id_list = ", ".join(str(i) for i in ids)
    return f"(SELECT DISTINCT run_id, frame FROM dc WHERE atom_id IN ({id_list})) f\n{joins}"


DISTANCE = f"""WITH {_DEDUP}
SELECT f.run_id, f.frame, {_dist('p0', 'p1')} AS distance
FROM {_picked([1, 10])}
"""

ANGLE = f"""WITH {_DEDUP}
SELECT f.run_id, f.frame, {_angle_deg('p0', 'p1', 'p2')} AS angle
FROM {_picked([1, 5, 8])}
"""

DIHEDRAL = f"""WITH {_DEDUP}
SELECT f.run_id, f.frame, {_torsion_deg('p0', 'p1', 'p2', 'p3')} AS torsion
FROM {_picked([1, 5, 8, 10])}
"""

DISTANCE_BY_NAME = f"""{_LABELLED},
s1 AS (SELECT run_id, frame, arg_min(struct_pack(id := atom_id, x := x, y := y, z := z), atom_id) AS p
       FROM lab WHERE atom_name = 'CA' AND res_id = 1 GROUP BY run_id, frame),
s2 AS (SELECT run_id, frame, arg_min(struct_pack(id := atom_id, x := x, y := y, z := z), atom_id) AS p
       FROM lab WHERE atom_name = 'CA' AND res_id = 3 GROUP BY run_id, frame),
f AS (SELECT run_id, frame FROM s1 UNION SELECT run_id, frame FROM s2)
SELECT f.run_id, f.frame, s1.p.id AS atom1, s2.p.id AS atom2,
       sqrt((s1.p.x - s2.p.x) * (s1.p.x - s2.p.x) + (s1.p.y - s2.p.y) * (s1.p.y - s2.p.y)
            + (s1.p.z - s2.p.z) * (s1.p.z - s2.p.z)) AS distance
FROM f LEFT JOIN s1 ON s1.run_id = f.run_id AND s1.frame = f.frame
       LEFT JOIN s2 ON s2.run_id = f.run_id AND s2.frame = f.frame
"""

DISTANCE_BETWEEN = f"""{_LABELLED},
c1 AS (SELECT run_id, frame, avg(x) AS a_x, avg(y) AS a_y, avg(z) AS a_z FROM lab
       WHERE res_id BETWEEN 1 AND 2 AND atom_name IN ('N', 'CA', 'C') GROUP BY run_id, frame),
c2 AS (SELECT run_id, frame, avg(x) AS b_x, avg(y) AS b_y, avg(z) AS b_z FROM lab
       WHERE res_id BETWEEN 3 AND 4 AND atom_name IN ('N', 'CA', 'C') GROUP BY run_id, frame)
SELECT c1.run_id, c1.frame, {_dist('a_', 'b_')} AS distance
FROM c1 JOIN c2 ON c1.run_id = c2.run_id AND c1.frame = c2.frame
"""


def _fold(c: str, edge: str) -> str:
    return (
        f"(CASE WHEN isnan({c}) THEN {c} WHEN {c} > 0 AND {c} < {edge} THEN {c} "
        f"WHEN {c} > {edge} THEN fmod({c}, trunc({edge})) WHEN {c} < 0 AND {c} > -{edge} THEN -{c} "
        f"WHEN {c} <= -{edge} THEN fmod(-{c}, trunc({edge})) ELSE 0.0 END + 0.0)"
    )


_BOXES = """bx AS (
  SELECT r.run_id, s.box_x, s.box_y, s.box_z
  FROM r JOIN (SELECT system_id, any_value(box_x) AS box_x, any_value(box_y) AS box_y, any_value(box_z) AS box_z
               FROM systems GROUP BY system_id) s ON r.system_id = s.system_id
  WHERE s.box_x IS NOT NULL AND s.box_y IS NOT NULL AND s.box_z IS NOT NULL)"""

WRAP_COORDINATES = f"""WITH {_DEDUP}, {_RUNS}, {_BOXES}
SELECT dc.run_id, dc.frame, dc.atom_id,
       {_fold('dc.x', 'bx.box_x')} AS x, {_fold('dc.y', 'bx.box_y')} AS y, {_fold('dc.z', 'bx.box_z')} AS z
FROM dc JOIN bx ON dc.run_id = bx.run_id
"""

_IMAGED = f"""{_LABELLED}, {_BOXES},
anc AS (SELECT lab.*, bx.box_x, bx.box_y, bx.box_z,
               avg(CASE WHEN mol_id = 1 THEN x END) OVER w AS ax,
               avg(CASE WHEN mol_id = 1 THEN y END) OVER w AS ay,
               avg(CASE WHEN mol_id = 1 THEN z END) OVER w AS az,
               count(CASE WHEN mol_id = 1 THEN 1 END) OVER w AS an
        FROM lab JOIN bx ON lab.run_id = bx.run_id
        WINDOW w AS (PARTITION BY lab.run_id, lab.frame)),
sh AS (SELECT run_id, frame, atom_id, res_name, box_x, box_y, box_z,
              x + trunc(box_x / 2) - trunc(ax) AS cx, y + trunc(box_y / 2) - trunc(ay) AS cy,
              z + trunc(box_z / 2) - trunc(az) AS cz
       FROM anc WHERE an > 0),
img AS (SELECT run_id, frame, atom_id, res_name, {_fold('cx', 'box_x')} AS x, {_fold('cy', 'box_y')} AS y,
               {_fold('cz', 'box_z')} AS z FROM sh)"""

AUTO_IMAGE = f"{_IMAGED}\nSELECT run_id, frame, atom_id, x, y, z FROM img\n"

IMAGED_EXTENT = f"""{_IMAGED}
SELECT run_id, atom_id, max(x) AS max_x, max(y) AS max_y, max(z) AS max_z,
       min(x) AS min_x, min(y) AS min_y, min(z) AS min_z
FROM img WHERE trim(res_name) <> 'WAT' AND isfinite(x) AND isfinite(y) AND isfinite(z)
GROUP BY run_id, atom_id
"""

_DONOR_RULES = """ta AS (
  SELECT system_id, atom_id, trim(any_value(atom_name)) AS atom_name, trim(any_value(res_name)) AS res_name
  FROM atoms GROUP BY system_id, atom_id),
k AS (SELECT system_id, atom_id, atom_name,
             lag(atom_id, 1) OVER w AS id1, lag(atom_id, 2) OVER w AS id2, lag(atom_id, 3) OVER w AS id3,
             substr(lag(atom_name, 1) OVER w, 1, 1) AS el1, substr(lag(atom_name, 2) OVER w, 1, 1) AS el2,
             substr(lag(atom_name, 3) OVER w, 1, 1) AS el3
      FROM ta WHERE res_name NOT IN ('WAT', 'PRO')
      WINDOW w AS (PARTITION BY system_id ORDER BY atom_id)),
dp AS (
  SELECT system_id, atom_id AS h_id, id1 AS donor_id FROM k
  WHERE substr(atom_name, 1, 1) = 'H' AND el1 IN ('N', 'O')
  UNION ALL
  SELECT system_id, atom_id, id2 FROM k WHERE substr(atom_name, 1, 1) = 'H' AND el2 = 'N' AND atom_name LIKE '%2'
  UNION ALL
  SELECT system_id, atom_id, id3 FROM k WHERE substr(atom_name, 1, 1) = 'H' AND el3 = 'N' AND atom_name LIKE '%3'),
t5 AS (SELECT system_id, atom_id, atom_name,
              lead(atom_id) OVER w AS next_id, lead(atom_name) OVER w AS next_name
       FROM ta WHERE atom_name IN ('HO5''', 'O5''') AND res_name = 'U5'
       WINDOW w AS (PARTITION BY system_id ORDER BY atom_id)),
td AS (SELECT system_id, atom_id AS h_id, next_id AS donor_id FROM t5
       WHERE atom_name = 'HO5''' AND next_name = 'O5'''),
ad AS (SELECT * FROM dp UNION ALL SELECT * FROM td)"""

DONOR_PAIRS = f"WITH {_DONOR_RULES}\nSELECT system_id, h_id, donor_id FROM dp\n"
TERMINAL_DONORS = f"WITH {_DONOR_RULES}\nSELECT system_id, h_id, donor_id FROM td\n"
ALL_DONORS = f"WITH {_DONOR_RULES}\nSELECT system_id, h_id, donor_id FROM ad\n"

LOCATE_DONORS = f"""{_LABELLED}, {_DONOR_RULES},
dd AS (SELECT DISTINCT system_id, h_id, donor_id FROM ad)
SELECT h.run_id, h.frame, dd.h_id, dd.donor_id, h.x AS h_x, h.y AS h_y, h.z AS h_z, d.x AS d_x, d.y AS d_y, d.z AS d_z
FROM dd JOIN lab h ON h.system_id = dd.system_id AND h.atom_id = dd.h_id
        JOIN lab d ON d.run_id = h.run_id AND d.frame = h.frame AND d.atom_id = dd.donor_id
"""

_BONDS = f"""{_LABELLED}, {_DONOR_RULES},
dd AS (SELECT DISTINCT system_id, h_id, donor_id FROM ad),
pol AS (SELECT * FROM lab WHERE trim(res_name) <> 'WAT'),
loc AS (SELECT h.run_id, h.frame, dd.h_id, dd.donor_id, h.x AS hx, h.y AS hy, h.z AS hz,
               d.x AS dx, d.y AS dy, d.z AS dz,
               trim(d.res_name) || '_' || CAST(d.res_id AS VARCHAR) || '@' || d.atom_name AS d_tag
        FROM dd JOIN pol h ON h.system_id = dd.system_id AND h.atom_id = dd.h_id
                JOIN pol d ON d.run_id = h.run_id AND d.frame = h.frame AND d.atom_id = dd.donor_id),
acc AS (SELECT run_id, frame, atom_id AS acceptor_id, x AS ax, y AS ay, z AS az,
               trim(res_name) || '_' || CAST(res_id AS VARCHAR) || '@' || atom_name AS a_tag
        FROM pol WHERE substr(atom_name, 1, 1) IN ('N', 'O')),
cand AS (SELECT loc.run_id, loc.frame, acc.acceptor_id, loc.donor_id, loc.h_id, acc.a_tag || '-' || loc.d_tag AS label,
                CASE WHEN {_finite('ax', 'ay', 'az', 'dx', 'dy', 'dz')} THEN {_dist('d', 'a')} END AS distance,
                {_angle_deg('d', 'h', 'a')} AS angle
         FROM loc JOIN acc ON loc.run_id = acc.run_id AND loc.frame = acc.frame),
bonds AS (SELECT * FROM cand WHERE distance BETWEEN 1.5 AND 3.5 AND angle >= 120)"""

HYDROGEN_BONDS = f"{_BONDS}\nSELECT run_id, frame, acceptor_id, donor_id, h_id, label, distance, angle FROM bonds\n"

# The records written by the bond writer: the bond rows without their ids.
WRITE_HBONDS = f"{_BONDS}\nSELECT run_id, frame, label, distance, angle FROM bonds\n"

HBOND_OCCUPANCY = f"""{_BONDS},
rf AS (SELECT run_id, count(DISTINCT frame) AS run_frames FROM coords GROUP BY run_id)
SELECT b.run_id, b.label, CAST(count(DISTINCT b.frame) AS INTEGER) AS n_frames,
       count(DISTINCT b.frame) / any_value(rf.run_frames) AS occupancy, avg(b.distance) AS mean_distance
FROM bonds b JOIN rf ON b.run_id = rf.run_id GROUP BY b.run_id, b.label
"""

PAIRS_WITHIN = f"""{_LABELLED},
sa AS (SELECT run_id, frame, atom_id AS a_id, x AS a_x, y AS a_y, z AS a_z FROM lab WHERE atom_name IN ('O')),
sb AS (SELECT run_id, frame, atom_id AS b_id, x AS b_x, y AS b_y, z AS b_z FROM lab WHERE atom_name IN ('N')),
p AS (SELECT sa.run_id, sa.frame, a_id, b_id,
             CASE WHEN {_finite('a_x', 'a_y', 'a_z', 'b_x', 'b_y', 'b_z')} THEN {_dist('a_', 'b_')} END AS distance
      FROM sa JOIN sb ON sa.run_id = sb.run_id AND sa.frame = sb.frame)
SELECT run_id, frame, a_id, b_id, distance FROM p WHERE distance BETWEEN 2.5 AND 3.5
"""

_TORSIONS = f"""{_LABELLED},
bb AS (SELECT run_id, frame, res_id,
              arg_min(CASE WHEN atom_name = 'N' THEN struct_pack(x := x, y := y, z := z) END,
                      CASE WHEN atom_name = 'N' THEN atom_id END) AS n,
              arg_min(CASE WHEN atom_name = 'CA' THEN struct_pack(x := x, y := y, z := z) END,
                      CASE WHEN atom_name = 'CA' THEN atom_id END) AS ca,
              arg_min(CASE WHEN atom_name = 'C' THEN struct_pack(x := x, y := y, z := z) END,
                      CASE WHEN atom_name = 'C' THEN atom_id END) AS c
       FROM lab WHERE trim(res_name) <> 'WAT' AND atom_name IN ('N', 'CA', 'C')
       GROUP BY run_id, frame, res_id),
j AS (SELECT cur.run_id, cur.frame, cur.res_id,
             cur.n.x AS nx, cur.n.y AS ny, cur.n.z AS nz, cur.ca.x AS cax, cur.ca.y AS cay, cur.ca.z AS caz,
             cur.c.x AS cx, cur.c.y AS cy, cur.c.z AS cz,
             prv.c.x AS pcx, prv.c.y AS pcy, prv.c.z AS pcz, prv.ca.x AS pcax, prv.ca.y AS pcay, prv.ca.z AS pcaz,
             nxt.n.x AS nnx, nxt.n.y AS nny, nxt.n.z AS nnz
      FROM bb cur
      LEFT JOIN bb prv ON prv.run_id = cur.run_id AND prv.frame = cur.frame AND prv.res_id = cur.res_id - 1
      LEFT JOIN bb nxt ON nxt.run_id = cur.run_id AND nxt.frame = cur.frame AND nxt.res_id = cur.res_id + 1),
tors AS (
  SELECT run_id, frame, res_id,
         {_torsion_deg('pc', 'n', 'ca', 'c')} AS phi,
         {_torsion_deg('n', 'ca', 'c', 'nn')} AS psi,
         {_torsion_deg('pca', 'pc', 'n', 'ca')} AS omega
  FROM j)"""
BACKBONE_DIHEDRALS = f"{_TORSIONS}\nSELECT run_id, frame, res_id, phi, psi, omega FROM tors\n"


def _fixed6(c: str) -> str:
    """Six fixed decimals, or ``null`` for a null value."""
    return f"CASE WHEN {c} IS NULL THEN 'null' ELSE printf('%.6f', {c}) END"


# One line per frame: the prefix, then a piece for every residue after the
# frame's first, in residue order.
DIHEDRAL_REPORT = f"""{_TORSIONS},
pieces AS (
  SELECT run_id, frame, res_id, lag(res_id) OVER w AS prev_res,
         'psi= ' || {_fixed6('lag(psi) OVER w')} || ' O= ' || {_fixed6('omega')}
           || 'Phi= ' || {_fixed6('phi')} || ' ' AS piece
  FROM tors WINDOW w AS (PARTITION BY run_id, frame ORDER BY res_id))
SELECT run_id, frame,
       'Frame' || CAST(frame AS VARCHAR) || ': '
         || coalesce(string_agg(CASE WHEN prev_res IS NOT NULL THEN piece END, '' ORDER BY res_id), '') AS line
FROM pieces GROUP BY run_id, frame
"""

# Exported atom lines: drop a trailing line break, split on commas, trim each
# field; keep lines of exactly eight fields whose integers and decimals
# parse, names are non-empty and coordinates finite, skipping empty and
# header lines; one row per key, from its first good line.
_INT = "'[+-]?[0-9]+'"
_DEC = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
READ_ATOM_RECORDS = f"""WITH l AS (
  SELECT batch_id, line_no, regexp_replace(line, '[\\r\\n]+$', '') AS t FROM atom_lines),
q AS (
  SELECT batch_id, line_no, t, len(string_split(t, ',')) AS n,
         trim(string_split(t, ',')[1]) AS f1, trim(string_split(t, ',')[2]) AS f2,
         trim(string_split(t, ',')[3]) AS f3, trim(string_split(t, ',')[4]) AS f4,
         trim(string_split(t, ',')[5]) AS f5, trim(string_split(t, ',')[6]) AS f6,
         trim(string_split(t, ',')[7]) AS f7, trim(string_split(t, ',')[8]) AS f8
  FROM l),
good AS (
  SELECT batch_id, line_no,
         TRY_CAST(f1 AS INTEGER) AS frame, TRY_CAST(f2 AS INTEGER) AS atom_id, f3 AS atom_name, f4 AS res_name,
         TRY_CAST(f5 AS INTEGER) AS res_id,
         TRY_CAST(f6 AS DOUBLE) AS x, TRY_CAST(f7 AS DOUBLE) AS y, TRY_CAST(f8 AS DOUBLE) AS z
  FROM q
  WHERE trim(t) <> '' AND f1 <> 'frameNo' AND n = 8
    AND regexp_full_match(f1, {_INT}) AND regexp_full_match(f2, {_INT}) AND regexp_full_match(f5, {_INT})
    AND regexp_full_match(f6, {_DEC}) AND regexp_full_match(f7, {_DEC}) AND regexp_full_match(f8, {_DEC})
    AND length(f3) > 0 AND length(f4) > 0)
SELECT batch_id, frame, atom_id,
       arg_min(atom_name, line_no) AS atom_name, arg_min(res_name, line_no) AS res_name,
       arg_min(res_id, line_no) AS res_id,
       arg_min(x, line_no) AS x, arg_min(y, line_no) AS y, arg_min(z, line_no) AS z
FROM good
WHERE frame IS NOT NULL AND atom_id IS NOT NULL AND res_id IS NOT NULL
  AND isfinite(x) AND isfinite(y) AND isfinite(z)
GROUP BY batch_id, frame, atom_id
"""

# The merged trajectory of the coordinate stream: one row per key, the
# earliest arrival and the number of deliveries.
INGEST_COORDS_STREAM = """
SELECT run_id, frame, atom_id, any_value(x) AS x, any_value(y) AS y, any_value(z) AS z,
       min(ingested_at) AS first_ingested_at, CAST(count(*) AS INTEGER) AS n_deliveries
FROM coords GROUP BY run_id, frame, atom_id
"""

_NAMED = {
    "clean_runs": CLEAN_RUNS,
    "attach_topology": ATTACH_TOPOLOGY,
    "sort_trajectory": SORT_TRAJECTORY,
    "mask_atoms": MASK_ATOMS,
    "mask_residues": MASK_RESIDUES,
    "mask_range": MASK_RANGE,
    "select_frames": SELECT_FRAMES,
    "select_residue": SELECT_RESIDUE,
    "select_atom": SELECT_ATOM,
    "strip_water": STRIP_WATER,
    "select_backbone": SELECT_BACKBONE,
    "select_polar": SELECT_POLAR,
    "select_leading": SELECT_LEADING,
    "preview": PREVIEW,
    "frame_quality": FRAME_QUALITY,
    "frame_gaps": FRAME_GAPS,
    "average_structure": AVERAGE_STRUCTURE,
    "coordinate_extent": COORDINATE_EXTENT,
    "centroid": CENTROID,
    "center": CENTER,
    "pair_with_reference": PAIR_WITH_REFERENCE,
    "distance": DISTANCE,
    "distance_by_name": DISTANCE_BY_NAME,
    "distance_between": DISTANCE_BETWEEN,
    "angle": ANGLE,
    "dihedral": DIHEDRAL,
    "backbone_dihedrals": BACKBONE_DIHEDRALS,
    "dihedral_report": DIHEDRAL_REPORT,
    "wrap_coordinates": WRAP_COORDINATES,
    "auto_image": AUTO_IMAGE,
    "imaged_extent": IMAGED_EXTENT,
    "donor_pairs": DONOR_PAIRS,
    "terminal_donors": TERMINAL_DONORS,
    "all_donors": ALL_DONORS,
    "locate_donors": LOCATE_DONORS,
    "pairs_within": PAIRS_WITHIN,
    "hydrogen_bonds": HYDROGEN_BONDS,
    "write_hbonds": WRITE_HBONDS,
    "hbond_occupancy": HBOND_OCCUPANCY,
    "read_atom_records": READ_ATOM_RECORDS,
}

# The streaming jobs end in the same result as their table counterparts.
_NAMED["stream_average_structure"] = AVERAGE_STRUCTURE
_NAMED["stream_frame_quality"] = FRAME_QUALITY
_NAMED["stream_hydrogen_bonds"] = HYDROGEN_BONDS
_NAMED["ingest_coords_stream"] = INGEST_COORDS_STREAM


def reference_sql() -> dict[str, str]:
    """Job name to reference SQL, for every job SQL can state."""
    return {**_NAMED, **UPLOAD_SQL}
