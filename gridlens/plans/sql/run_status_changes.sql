-- First status and each change per simulation, up to its first terminal status.
WITH d AS (
  SELECT DISTINCT simulation_id, execution_id, observed_at, seq, status, solution_ids FROM run_status
), o AS (
  SELECT *, lag(status) OVER w AS prev,
         coalesce(sum(CASE WHEN status IN ('CompletedSuccess', 'Failed', 'Cancelled', 'CompletedError') THEN 1 ELSE 0 END)
                  OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS terminal_before
  FROM d WINDOW w AS (PARTITION BY simulation_id ORDER BY observed_at, seq)
), c AS (
  SELECT * FROM o WHERE (prev IS NULL OR status <> prev) AND terminal_before = 0
)
SELECT simulation_id, execution_id, observed_at, seq, status FROM c
