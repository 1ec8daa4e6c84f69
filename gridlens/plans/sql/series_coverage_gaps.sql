-- Every hour of each series' horizon is listed, and neighbouring ones without a value are joined to gaps.
WITH reached AS (
  SELECT f.SolutionId, f.SeriesId, date_trunc('hour', p.StartDate) AS hour, d.Value
  FROM fullkeyinfo f JOIN datapoints d ON d.SeriesId = f.SeriesId JOIN periods p ON p.PeriodId = d.PeriodId
  WHERE f.PeriodTypeName = 'Interval'
), horizon AS (
  SELECT SolutionId, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM reached GROUP BY SolutionId
), missing AS (
  SELECT f.SolutionId, f.SeriesId, h.hour FROM fullkeyinfo f JOIN horizon h ON h.SolutionId = f.SolutionId
  WHERE f.PeriodTypeName = 'Interval'
  EXCEPT SELECT SolutionId, SeriesId, hour FROM reached WHERE Value IS NOT NULL
), numbered AS (
  SELECT *, hour - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY SeriesId ORDER BY hour) AS stretch FROM missing
)
SELECT SolutionId, SeriesId, CAST(min(hour) AS TIMESTAMP) AS gap_start,
       CAST(max(hour) + INTERVAL 1 HOUR AS TIMESTAMP) AS gap_end, count(*) AS missing_hours
FROM numbered GROUP BY SolutionId, SeriesId, stretch
