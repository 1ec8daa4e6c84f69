-- One value per known series and period: that of the newest file that has one.
WITH known AS (
  SELECT f.SolutionId, d.SeriesId, d.PeriodId, d.Value, d.dataFileId
  FROM datapoints d JOIN fullkeyinfo f ON f.SeriesId = d.SeriesId
  WHERE d.PeriodId IN (SELECT PeriodId FROM periods)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY SeriesId, PeriodId
                               ORDER BY Value IS NULL, dataFileId DESC, Value DESC) AS place FROM known
)
SELECT SolutionId, SeriesId, PeriodId, max(Value) FILTER (place = 1) AS Value, count(*) AS source_rows,
       count(DISTINCT Value) > 1 AS restated
FROM ranked GROUP BY SolutionId, SeriesId, PeriodId
