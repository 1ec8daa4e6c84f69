-- Every version of each catalog path, the time since the one before it, and whether a later one predates it.
SELECT v.path, v.version, v.committed_at,
       date_diff('microsecond', (SELECT arg_max(p.committed_at, p.version) FROM file_versions p
                                 WHERE p.path = v.path AND p.version < v.version), v.committed_at) / 1e6 AS seconds_since_previous,
       EXISTS (SELECT 1 FROM file_versions l WHERE l.path = v.path AND l.version > v.version
               AND l.committed_at < v.committed_at) AS predated
FROM (SELECT DISTINCT path, version, committed_at FROM file_versions) v
WHERE v.path IN (SELECT path FROM catalog_entries)
