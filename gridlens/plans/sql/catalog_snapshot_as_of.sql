-- The version of each path current at 2026-01-01.
WITH v AS (SELECT DISTINCT path, version, checksum FROM file_versions
           WHERE committed_at <= TIMESTAMP '2026-01-01 00:00:00'),
r AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY version DESC) AS rn FROM v)
SELECT path, version, checksum FROM r WHERE rn = 1
