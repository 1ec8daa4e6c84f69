-- Simulations whose payload is not one valid JSON object.
SELECT DISTINCT simulation_id FROM sim_requests
WHERE NOT CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
