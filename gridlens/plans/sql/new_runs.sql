-- Simulations received before June 2026 that were not yet seen before May 2026.
WITH a AS (
  SELECT * FROM run_status WHERE received_at < TIMESTAMP '2026-06-01 00:00:00'
), f AS (
  SELECT simulation_id, arg_min(execution_id, (observed_at, seq)) AS execution_id, min(observed_at) AS first_observed_at
  FROM a GROUP BY simulation_id
)
SELECT * FROM f WHERE simulation_id NOT IN (
  SELECT simulation_id FROM run_status WHERE received_at < TIMESTAMP '2026-05-01 00:00:00')
