-- The stage that each submitted simulation reached, from request to loaded values.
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
), q AS (
  SELECT DISTINCT simulation_id, execution_id, model_name FROM sim_requests
), a AS (
  SELECT q.*, cur.status, cur.finished, CASE WHEN cur.status = 'CompletedSuccess' THEN cur.solution_ids[1] END AS solution_id
  FROM q LEFT JOIN cur ON cur.simulation_id = q.simulation_id
), n AS (
  SELECT f.SolutionId AS solution_id, count(d.SeriesId) AS data_rows
  FROM fullkeyinfo f LEFT JOIN datapoints d ON d.SeriesId = f.SeriesId GROUP BY f.SolutionId
)
SELECT a.simulation_id, a.execution_id, a.model_name, a.status, a.solution_id, coalesce(n.data_rows, 0) AS data_rows,
       CASE WHEN a.status IS NULL THEN 'never_polled' WHEN NOT a.finished THEN 'unfinished'
            WHEN a.status <> 'CompletedSuccess' THEN 'unsuccessful' WHEN a.solution_id IS NULL THEN 'no_solution'
            WHEN n.solution_id IS NULL THEN 'not_loaded' WHEN n.data_rows = 0 THEN 'no_values' ELSE 'delivered' END AS stage
FROM a LEFT JOIN n ON n.solution_id = a.solution_id
