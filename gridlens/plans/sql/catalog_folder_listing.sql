-- Live model files with their count of distinct versions and latest version.
SELECT e.path, count(DISTINCT v.version) AS version_count, max(v.version) AS latest_version
FROM catalog_entries e LEFT JOIN file_versions v ON v.path = e.path
WHERE NOT e.is_deleted AND regexp_full_match(e.path, '^Projects/[^/]*/Models/.*$')
GROUP BY e.path
