"""Reference SQL (DuckDB dialect) stating what the topology upload jobs return.

The statements parse ``topology_files`` on their own: split the text on
``%FLAG``, cut each section's lines into fields of the width its
``%FORMAT`` gives, then check every section's length against POINTERS
(item 1 atoms, item 12 residues).  Spans, box and atoms follow from the
valid files only.
"""

from __future__ import annotations

# Sections, fixed-width fields, validity, residue and molecule spans and
# the atom positions shared by the statements below.
_TOPO = r"""WITH f AS (SELECT file_id, file_name, replace(body, chr(13), '') AS b FROM topology_files),
parts AS (SELECT file_id, string_split(b, '%FLAG ') AS p FROM f),
chunks AS (SELECT file_id, unnest(range(2, len(p) + 1)) AS i, p FROM parts),
sec AS (
  SELECT file_id, trim(split_part(p[i], chr(10), 1)) AS section,
         list_filter(string_split(p[i], chr(10))[2:], lambda l: length(l) > 0 AND NOT starts_with(l, '%')) AS lines,
         coalesce(TRY_CAST(nullif(regexp_extract(p[i], '%FORMAT\(\d*[A-Za-z](\d+)', 1), '') AS INTEGER),
                  CASE trim(split_part(p[i], chr(10), 1))
                    WHEN 'ATOM_NAME' THEN 4 WHEN 'RESIDUE_LABEL' THEN 4
                    WHEN 'MASS' THEN 16 WHEN 'BOX_DIMENSIONS' THEN 16 ELSE 8 END) AS w
  FROM chunks),
fld AS (
  SELECT file_id, section,
         flatten(list_transform(lines, lambda l: list_transform(range(0, CAST(ceil(length(l) / w) AS INTEGER)),
                                                              lambda k: substr(l, k * w + 1, w)))) AS v
  FROM sec
  WHERE section IN ('POINTERS', 'ATOM_NAME', 'MASS', 'RESIDUE_LABEL', 'RESIDUE_POINTER',
                    'ATOMS_PER_MOLECULE', 'BOX_DIMENSIONS')),
per AS (
  SELECT f.file_id, f.file_name,
         first(v) FILTER (WHERE section = 'POINTERS') AS ptr,
         first(v) FILTER (WHERE section = 'ATOM_NAME') AS names,
         first(v) FILTER (WHERE section = 'MASS') AS mass,
         first(v) FILTER (WHERE section = 'RESIDUE_LABEL') AS labels,
         first(v) FILTER (WHERE section = 'RESIDUE_POINTER') AS rptr,
         first(v) FILTER (WHERE section = 'ATOMS_PER_MOLECULE') AS apm,
         first(v) FILTER (WHERE section = 'BOX_DIMENSIONS') AS box
  FROM f LEFT JOIN fld ON f.file_id = fld.file_id
  GROUP BY f.file_id, f.file_name),
cnt AS (
  SELECT *, TRY_CAST(trim(ptr[1]) AS INTEGER) AS n_atoms, TRY_CAST(trim(ptr[12]) AS INTEGER) AS n_res,
         list_transform(mass, lambda m: TRY_CAST(trim(m) AS DOUBLE)) AS massv,
         list_transform(rptr, lambda r: TRY_CAST(trim(r) AS INTEGER)) AS rptrv,
         list_transform(apm, lambda m: TRY_CAST(trim(m) AS INTEGER)) AS apmv
  FROM per),
chk AS (
  SELECT *, coalesce(
      len(ptr) >= 12 AND names IS NOT NULL AND massv IS NOT NULL AND labels IS NOT NULL AND rptrv IS NOT NULL
      AND len(names) = n_atoms AND len(massv) = n_atoms AND len(labels) = n_res AND len(rptrv) = n_res
      AND (apmv IS NULL OR list_sum(apmv) = n_atoms), false) AS valid
  FROM cnt),
ok AS (SELECT * FROM chk WHERE valid),
res AS (
  SELECT file_id, n_atoms, unnest(range(1, n_res + 1)) AS res_id, labels, rptrv FROM ok),
spans AS (
  SELECT file_id, res_id, replace(substr(labels[res_id], 1, 3), ' ', '') AS res_name,
         rptrv[res_id] AS first_atom, coalesce(rptrv[res_id + 1] - 1, n_atoms) AS last_atom
  FROM res),
mols AS (
  SELECT file_id, unnest(range(1, len(apmv) + 1)) AS mol_id, apmv FROM ok WHERE apmv IS NOT NULL),
mspans AS (
  SELECT file_id, mol_id, apmv[mol_id] AS n_atoms,
         1 + coalesce(list_sum(apmv[1:mol_id - 1]), 0) AS first_atom
  FROM mols),
atm AS (
  SELECT file_id, unnest(range(1, n_atoms + 1)) AS atom_id, names, massv FROM ok)"""

TOPOLOGY_VALIDATION = _TOPO + "\nSELECT file_id, file_name FROM chk WHERE NOT valid\n"
RESIDUE_SPANS = _TOPO + """
SELECT file_id, CAST(res_id AS INTEGER) AS res_id, res_name, first_atom, last_atom,
       last_atom - first_atom + 1 AS n_atoms
FROM spans
"""
MOLECULE_SPANS = _TOPO + """
SELECT file_id, CAST(mol_id AS INTEGER) AS mol_id, CAST(first_atom AS INTEGER) AS first_atom,
       CAST(first_atom + n_atoms - 1 AS INTEGER) AS last_atom, n_atoms
FROM mspans
"""
TOPOLOGY_BOX = _TOPO + """
SELECT file_id, TRY_CAST(trim(box[2]) AS DOUBLE) AS box_x, TRY_CAST(trim(box[3]) AS DOUBLE) AS box_y,
       TRY_CAST(trim(box[4]) AS DOUBLE) AS box_z
FROM ok WHERE box IS NOT NULL
"""
INGEST_TOPOLOGY = _TOPO + """
SELECT atm.file_id, CAST(atm.atom_id AS INTEGER) AS atom_id, replace(atm.names[atm.atom_id], ' ', '') AS atom_name,
       s.res_name, CAST(s.res_id AS INTEGER) AS res_id, CAST(m.mol_id AS INTEGER) AS mol_id,
       atm.massv[atm.atom_id] AS mass
FROM atm
LEFT JOIN spans s ON s.file_id = atm.file_id AND atm.atom_id BETWEEN s.first_atom AND s.last_atom
LEFT JOIN mspans m ON m.file_id = atm.file_id AND atm.atom_id BETWEEN m.first_atom AND m.first_atom + m.n_atoms - 1
"""
UPLOAD_SQL = {"topology_validation": TOPOLOGY_VALIDATION, "residue_spans": RESIDUE_SPANS, "molecule_spans": MOLECULE_SPANS,
       "topology_box": TOPOLOGY_BOX, "ingest_topology": INGEST_TOPOLOGY}
