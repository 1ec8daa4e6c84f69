-- Mirror files checked against the latest catalog checksum.
WITH v AS (SELECT DISTINCT path, version, checksum FROM file_versions),
m AS (SELECT path, max(version) AS latest FROM v GROUP BY path),
lv AS (SELECT v.path, v.checksum FROM v JOIN m ON m.path = v.path AND m.latest = v.version)
SELECT l.local_root, l.rel_path,
       CASE WHEN lv.path IS NULL THEN 'missing' WHEN l.checksum = lv.checksum THEN 'ok' ELSE 'mismatch' END AS status
FROM local_files l LEFT JOIN lv ON lv.path = l.remote_root || '/' || l.rel_path
