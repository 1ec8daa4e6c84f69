-- Sync decision per mirror and path, with conflict copies beside the local file.
WITH v AS (SELECT DISTINCT path, version, checksum FROM file_versions),
m AS (SELECT path, max(version) AS latest FROM v GROUP BY path),
lv AS (SELECT v.path, v.version AS latest, v.checksum AS remote_checksum
       FROM v JOIN m ON m.path = v.path AND m.latest = v.version),
cat AS (SELECT lv.* FROM lv JOIN catalog_entries e ON e.path = lv.path WHERE NOT e.is_deleted),
mirrors AS (SELECT DISTINCT local_root, remote_root FROM local_files),
cs AS (SELECT mirrors.local_root, cat.* FROM cat JOIN mirrors ON starts_with(cat.path, mirrors.remote_root || '/')),
ls AS (SELECT local_root, remote_root || '/' || rel_path AS path, checksum, base_version FROM local_files),
j AS (
  SELECT coalesce(ls.local_root, cs.local_root) AS local_root, coalesce(ls.path, cs.path) AS path,
         ls.local_root IS NOT NULL AS has_local, cs.path IS NOT NULL AS has_remote,
         ls.checksum, ls.base_version, cs.latest, cs.remote_checksum, bv.checksum AS base_checksum
  FROM ls FULL OUTER JOIN cs ON cs.local_root = ls.local_root AND cs.path = ls.path
  LEFT JOIN v bv ON bv.path = ls.path AND bv.version = ls.base_version
), d AS (
  SELECT local_root, path,
         CASE WHEN NOT has_remote THEN 'upload'
              WHEN NOT has_local THEN 'download'
              WHEN checksum = remote_checksum THEN 'none'
              WHEN base_version IS NULL THEN 'download'
              WHEN latest - base_version = 0 THEN 'upload'
              WHEN latest - base_version = 1 AND checksum = base_checksum THEN 'download'
              ELSE 'conflict_copy' END AS action
  FROM j
)
SELECT local_root, path, action,
       CASE WHEN action <> 'conflict_copy' THEN path
            WHEN regexp_matches(path, '\.[^./]*$') THEN regexp_replace(path, '(\.[^./]*)$', '.conflict\1')
            ELSE path || '.conflict' END AS target_path
FROM d
