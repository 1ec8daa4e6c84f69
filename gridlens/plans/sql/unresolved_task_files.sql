-- Task file references the catalog cannot satisfy, with the reason.
WITH r AS (
  SELECT DISTINCT simulation_id, payload FROM sim_requests
  WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
), t AS (
  SELECT simulation_id, unnest(from_json(json_extract(payload, '$.SimulationOptions.SimulationTasks'),
    '[{"Name": "VARCHAR", "TaskType": "VARCHAR", "Arguments": "VARCHAR", "ContinueOnError": "BOOLEAN",
       "ExecutionOrder": "INTEGER", "Files": [{"Path": "VARCHAR", "Version": "INTEGER"}]}]')) AS task
  FROM r
), f AS (
  SELECT DISTINCT simulation_id, task.ExecutionOrder AS execution_order, fr.Path AS ref_path,
         fr.Version AS requested_version
  FROM (SELECT simulation_id, task, unnest(task.Files) AS fr FROM t)
), live AS (
  SELECT path FROM catalog_entries WHERE NOT is_deleted
), v AS (SELECT DISTINCT path, version, checksum FROM file_versions),
lv AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY version DESC) AS rn FROM v) WHERE rn = 1),
g AS (
  SELECT f.*, live.path FROM f JOIN live
    ON regexp_full_match(live.path, '^' || replace(replace(regexp_replace(regexp_replace(f.ref_path,
         '([\\.^$|?+()\[\]{}])', '\\\1', 'g'), '\*\*', chr(1), 'g'), '*', '[^/]*'), chr(1), '.*') || '$')
       AND true
  WHERE ends_with(f.ref_path, '/**')
), lits AS (
  SELECT f.*, f.ref_path AS path, live.path IS NOT NULL AS is_live
  FROM f LEFT JOIN live ON live.path = f.ref_path
  WHERE NOT ends_with(f.ref_path, '/**')
), n AS (SELECT path, count(*) AS versions FROM v GROUP BY path)
SELECT DISTINCT simulation_id, execution_order, ref_path AS path, requested_version, 'empty_glob' AS reason
FROM f WHERE ends_with(ref_path, '/**')
  AND NOT EXISTS (SELECT 1 FROM g WHERE g.simulation_id = f.simulation_id
                  AND g.execution_order IS NOT DISTINCT FROM f.execution_order AND g.ref_path = f.ref_path
                  AND g.requested_version IS NOT DISTINCT FROM f.requested_version)
UNION
SELECT simulation_id, execution_order, path, requested_version,
       CASE WHEN NOT is_live THEN 'missing_path'
            WHEN n.versions IS NULL THEN 'no_versions'
            WHEN requested_version IS NOT NULL AND ev.version IS NULL THEN 'unknown_version' END AS reason
FROM lits LEFT JOIN n USING (path)
LEFT JOIN v ev ON ev.path = lits.path AND ev.version = lits.requested_version
WHERE NOT is_live OR n.versions IS NULL OR (requested_version IS NOT NULL AND ev.version IS NULL)
