-- Seconds from first observation to first terminal status per finished simulation.
WITH d AS (
  SELECT DISTINCT simulation_id, execution_id, observed_at, seq, status, solution_ids FROM run_status
), o AS (
  SELECT *, lag(status) OVER w AS prev,
         coalesce(sum(CASE WHEN status IN ('CompletedSuccess', 'Failed', 'Cancelled', 'CompletedError') THEN 1 ELSE 0 END)
                  OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS terminal_before
  FROM d WINDOW w AS (PARTITION BY simulation_id ORDER BY observed_at, seq)
), c AS (
  SELECT * FROM o WHERE (prev IS NULL OR status <> prev) AND terminal_before = 0
), s AS (
  SELECT simulation_id, arg_min(execution_id, (observed_at, seq)) AS execution_id, min(observed_at) AS first_seen
  FROM c GROUP BY simulation_id
), e AS (
  SELECT simulation_id, observed_at AS finished_at, status AS final_status FROM c WHERE status IN ('CompletedSuccess', 'Failed', 'Cancelled', 'CompletedError')
)
SELECT s.simulation_id, s.execution_id, s.first_seen, e.finished_at, e.final_status,
       epoch_us(e.finished_at - s.first_seen) / 1e6 AS seconds
FROM s JOIN e ON e.simulation_id = s.simulation_id
