-- Latest version of every live script file.
WITH v AS (SELECT DISTINCT path, version, checksum, size_bytes FROM file_versions),
r AS (SELECT v.*, row_number() OVER (PARTITION BY v.path ORDER BY v.version DESC) AS rn
      FROM v JOIN catalog_entries e ON e.path = v.path
      WHERE NOT e.is_deleted AND regexp_full_match(e.path, '^Projects/[^/]*/Scripts/.*$'))
SELECT path, version, checksum, size_bytes FROM r WHERE rn = 1
