-- Upload decision for every hashed mirror file.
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
)
SELECT local_root, rel_path, path, action, new_version FROM b
