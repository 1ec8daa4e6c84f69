-- Tasks of every valid payload.
WITH r AS (
  SELECT DISTINCT simulation_id, payload FROM sim_requests
  WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
), t AS (
  SELECT simulation_id, unnest(from_json(json_extract(payload, '$.SimulationOptions.SimulationTasks'),
    '[{"Name": "VARCHAR", "TaskType": "VARCHAR", "Arguments": "VARCHAR", "ContinueOnError": "BOOLEAN",
       "ExecutionOrder": "INTEGER", "Files": [{"Path": "VARCHAR", "Version": "INTEGER"}]}]')) AS task
  FROM r
)
SELECT simulation_id, task.Name AS task_name, task.TaskType AS task_type, task.ExecutionOrder AS execution_order,
       task.Arguments AS arguments, task.ContinueOnError AS continue_on_error,
       CAST(coalesce(len(task.Files), 0) AS INTEGER) AS file_count
FROM t
