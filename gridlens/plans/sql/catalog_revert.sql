-- Mirror files of model folders pointed back at version 0.
WITH l AS (SELECT *, remote_root || '/' || rel_path AS path FROM local_files),
z AS (SELECT DISTINCT path, checksum FROM file_versions WHERE version = 0)
SELECT l.local_root, l.rel_path,
       CASE WHEN z.path IS NOT NULL AND regexp_full_match(l.path, '^Projects/[^/]*/Models/.*$')
            THEN z.checksum ELSE l.checksum END AS checksum,
       CASE WHEN z.path IS NOT NULL AND regexp_full_match(l.path, '^Projects/[^/]*/Models/.*$')
            THEN 0 ELSE l.base_version END AS base_version
FROM l LEFT JOIN z ON z.path = l.path
