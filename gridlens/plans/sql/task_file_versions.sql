-- Catalog version each task file reference resolves to.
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
), c AS (
  SELECT simulation_id, execution_order, path, requested_version, true AS is_live FROM g
  UNION ALL
  SELECT simulation_id, execution_order, path, requested_version, is_live FROM lits
)
SELECT DISTINCT c.simulation_id, c.execution_order, c.path, c.requested_version,
       CASE WHEN NOT c.is_live THEN NULL WHEN c.requested_version IS NULL THEN lv.version
            WHEN ev.version IS NOT NULL THEN c.requested_version END AS version,
       CASE WHEN NOT c.is_live THEN NULL WHEN c.requested_version IS NULL THEN lv.checksum
            WHEN ev.version IS NOT NULL THEN ev.checksum END AS checksum
FROM c LEFT JOIN lv ON lv.path = c.path
LEFT JOIN v ev ON ev.path = c.path AND ev.version = c.requested_version
