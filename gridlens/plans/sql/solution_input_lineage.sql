-- File versions that each successful run was given at its submission, and whether they have changed since.
WITH d AS (
  SELECT DISTINCT simulation_id, execution_id, observed_at, seq, status, solution_ids FROM run_status
), o AS (
  SELECT *, lag(status) OVER w AS prev,
         coalesce(sum(CASE WHEN status IN ('CompletedSuccess', 'Failed', 'Cancelled', 'CompletedError') THEN 1 ELSE 0 END)
                  OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS terminal_before
  FROM d WINDOW w AS (PARTITION BY simulation_id ORDER BY observed_at, seq)
), c AS (
  SELECT * FROM o WHERE (prev IS NULL OR status <> prev) AND terminal_before = 0
), l AS (
  SELECT *, row_number() OVER (PARTITION BY simulation_id ORDER BY observed_at DESC, seq DESC) AS rn FROM c
), cur AS (
  SELECT simulation_id, execution_id, status, observed_at, seq, solution_ids, status IN ('CompletedSuccess', 'Failed', 'Cancelled', 'CompletedError') AS finished
  FROM l WHERE rn = 1
), r AS (
  SELECT DISTINCT simulation_id, submitted_at, payload FROM sim_requests
  WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
), t AS (
  SELECT simulation_id, submitted_at, unnest(from_json(json_extract(payload, '$.SimulationOptions.SimulationTasks'),
    '[{"Name": "VARCHAR", "TaskType": "VARCHAR", "Arguments": "VARCHAR", "ContinueOnError": "BOOLEAN",
       "ExecutionOrder": "INTEGER", "Files": [{"Path": "VARCHAR", "Version": "INTEGER"}]}]')) AS task
  FROM r
), f AS (
  SELECT DISTINCT simulation_id, submitted_at, fr.Path AS ref_path,
         fr.Version AS requested_version
  FROM (SELECT simulation_id, submitted_at, unnest(task.Files) AS fr FROM t)
), v AS (SELECT DISTINCT path, version, committed_at, checksum FROM file_versions
), paths AS (SELECT DISTINCT path FROM v
), g AS (
  SELECT f.*, paths.path FROM f JOIN paths
    ON starts_with(paths.path, regexp_extract(f.ref_path, '^[^*]*'))
       AND regexp_full_match(paths.path, replace(replace(regexp_replace(regexp_replace(f.ref_path,
         '([\\.^$|?+()\[\]{}])', '\\\1', 'g'), '\*\*', chr(1), 'g'), '*', '[^/]*'), chr(1), '.*'))
  WHERE ends_with(f.ref_path, '/**')
  UNION ALL
  SELECT f.*, f.ref_path FROM f WHERE NOT ends_with(f.ref_path, '/**')
), used AS (
  SELECT g.simulation_id, g.path, max(v.version) AS used_version
  FROM g JOIN v ON v.path = g.path
   AND CASE WHEN g.requested_version IS NULL THEN v.committed_at <= g.submitted_at ELSE v.version = g.requested_version END
  GROUP BY g.simulation_id, g.path, g.requested_version
)
SELECT DISTINCT used.simulation_id, cur.solution_ids[1] AS solution_id, used.path, used.used_version,
       latest.version AS latest_version, v.checksum <> latest.checksum AS outdated
FROM used JOIN cur ON cur.simulation_id = used.simulation_id AND cur.status = 'CompletedSuccess'
JOIN v ON v.path = used.path AND v.version = used.used_version
JOIN (SELECT path, max(version) AS version, arg_max(checksum, version) AS checksum FROM v GROUP BY path) latest ON latest.path = used.path
