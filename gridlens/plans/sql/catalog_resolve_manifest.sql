-- File versions a three-row download manifest resolves to.
WITH mf(manifest_row, glob_regex, local_folder, pin, snap) AS (
  VALUES (1, '^Projects/[^/]*/Scripts/[^/]*\.py$', './scripts', NULL::INTEGER, NULL::TIMESTAMP),
         (2, '^Projects/.*/Models/[^/]*\.xml$', './models', NULL::INTEGER, TIMESTAMP '2026-01-01 00:00:00'),
         (3, '^Projects/.*/Inputs/.*$', './inputs', 0, NULL::TIMESTAMP)
), hit AS (
  SELECT mf.*, e.path FROM catalog_entries e JOIN mf ON regexp_full_match(e.path, mf.glob_regex)
  WHERE NOT e.is_deleted
), v AS (SELECT DISTINCT path, version, checksum, committed_at FROM file_versions),
ok AS (
  SELECT hit.manifest_row, hit.path, v.version, v.checksum,
         row_number() OVER (PARTITION BY hit.manifest_row, hit.path ORDER BY v.version DESC) AS rn
  FROM hit JOIN v ON v.path = hit.path
  WHERE CASE WHEN hit.pin IS NOT NULL THEN v.version = hit.pin
             WHEN hit.snap IS NOT NULL THEN v.committed_at <= hit.snap ELSE true END
), res AS (
  SELECT hit.manifest_row, hit.path, ok.version, ok.checksum,
         hit.local_folder || '/' || string_split(hit.path, '/')[-1] AS local_path
  FROM hit LEFT JOIN ok ON ok.manifest_row = hit.manifest_row AND ok.path = hit.path AND ok.rn = 1
)
SELECT manifest_row, path, version, checksum, local_path FROM res
