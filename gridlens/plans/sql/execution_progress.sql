-- Pending and succeeded simulations per execution.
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
), prog AS (
  SELECT execution_id, count(*) AS simulations, count(*) FILTER (WHERE NOT finished) AS pending,
         count(*) FILTER (WHERE status = 'CompletedSuccess') AS succeeded,
         count(*) FILTER (WHERE NOT finished) = 0 AS finished
  FROM cur GROUP BY execution_id
)
SELECT * FROM prog
