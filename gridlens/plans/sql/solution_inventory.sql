-- Per solution: distinct models, series, value rows and the simulated time range its values cover.
WITH s AS (
  SELECT SolutionId, count(DISTINCT ModelName) AS models, count(*) AS series FROM fullkeyinfo GROUP BY SolutionId
), d AS (
  SELECT d.SolutionId, count(*) AS data_rows, min(p.StartDate) AS first_start, max(p.EndDate) AS last_end
  FROM datapoints d LEFT JOIN periods p ON p.PeriodId = d.PeriodId GROUP BY d.SolutionId
)
SELECT s.SolutionId, s.models, s.series, coalesce(d.data_rows, 0) AS data_rows, d.first_start, d.last_end
FROM s LEFT JOIN d USING (SolutionId)
