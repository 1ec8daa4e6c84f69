-- Two Horizon attribute rows with the OLE start date per readable request.
WITH r AS (
  SELECT DISTINCT simulation_id, model_name, horizon_date FROM sim_requests
), p AS (
  SELECT *, regexp_extract(horizon_date, '^(\d{1,2})/(\d{1,2})/(\d{2})$', ['m', 'd', 'y']) AS part FROM r
), q AS (
  SELECT *,
         CASE WHEN horizon_date = 'TODAY' THEN TIMESTAMP '2026-09-01 12:00:00'
              WHEN part.m <> '' THEN CAST(try_cast(printf('%04d-%02d-%02d',
                     CASE WHEN CAST(part.y AS INTEGER) >= 69 THEN 1900 ELSE 2000 END + CAST(part.y AS INTEGER),
                     CAST(part.m AS INTEGER), CAST(part.d AS INTEGER)) AS DATE) AS TIMESTAMP)
         END AS start
  FROM p
)
SELECT simulation_id, 'Horizon' AS Class, model_name AS Name, a.Attribute,
       date_diff('day', DATE '1899-12-30', CAST(start AS DATE))
         + (hour(start) * 3600 + minute(start) * 60 + second(start)) / 86400.0 AS Value
FROM q, (VALUES ('Date From'), ('Chrono Date From')) AS a(Attribute)
WHERE start IS NOT NULL
