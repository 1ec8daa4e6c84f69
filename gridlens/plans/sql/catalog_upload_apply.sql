-- Catalog entries and latest versions after one upload round.
WITH v AS (SELECT DISTINCT path, version, checksum FROM file_versions),
m AS (SELECT path, max(version) AS latest FROM v GROUP BY path),
lv AS (SELECT v.path, v.version AS latest_version, v.checksum AS latest_checksum
       FROM v JOIN m ON m.path = v.path AND m.latest = v.version),
i AS (SELECT *, remote_root || '/' || rel_path AS path FROM local_files WHERE checksum IS NOT NULL),
a AS (
  SELECT i.*, e.is_versioned, e.is_deleted, lv.latest_version, lv.latest_checksum,
         CASE WHEN e.path IS NULL THEN 'create'
              WHEN i.checksum = lv.latest_checksum AND NOT e.is_deleted THEN 'skip'
              WHEN i.checksum = lv.latest_checksum AND e.is_deleted THEN 'undelete'
              WHEN e.is_versioned AND NOT e.is_deleted THEN 'new_version'
              WHEN e.is_versioned AND e.is_deleted THEN 'undelete_new_version'
              ELSE 'overwrite' END AS action
  FROM i LEFT JOIN catalog_entries e ON e.path = i.path LEFT JOIN lv ON lv.path = i.path
), b AS (
  SELECT *, CAST(CASE WHEN action IN ('new_version', 'undelete_new_version') THEN coalesce(latest_version + 1, 0)
                      WHEN action = 'create' THEN 0 END AS INTEGER) AS new_version
  FROM a
), c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, local_root ASC) AS rn FROM b)
  WHERE rn = 1 AND action <> 'skip'
), ne AS (
  SELECT e.path, e.is_versioned,
         CASE WHEN c.action IN ('undelete', 'new_version', 'undelete_new_version', 'overwrite') THEN false
              ELSE e.is_deleted END AS is_deleted
  FROM catalog_entries e LEFT JOIN c ON c.path = e.path
  UNION ALL
  SELECT path, true, false FROM c WHERE action = 'create'
), nv AS (
  SELECT v.path, v.version,
         CASE WHEN c.action = 'overwrite' AND v.version = m.latest THEN c.checksum ELSE v.checksum END AS checksum
  FROM v LEFT JOIN m ON m.path = v.path LEFT JOIN c ON c.path = v.path
  UNION ALL
  SELECT path, new_version, checksum FROM c WHERE action IN ('create', 'new_version', 'undelete_new_version')
), nl AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY version DESC) AS rn FROM nv) WHERE rn = 1
)
SELECT ne.path, ne.is_versioned, ne.is_deleted, nl.version AS latest_version, nl.checksum AS latest_checksum
FROM ne LEFT JOIN nl ON nl.path = ne.path
