-- Per solution: value rows, exact repeats, restated keys, orphans, NULL values and series without data.
WITH ids AS (
  SELECT SolutionId FROM fullkeyinfo UNION SELECT SolutionId FROM datapoints
), d AS (
  SELECT SolutionId, count(*) AS data_rows,
         count(*) FILTER (WHERE Value IS NULL) AS null_values,
         count(*) FILTER (WHERE SeriesId NOT IN (SELECT SeriesId FROM fullkeyinfo)) AS orphan_series_rows,
         count(*) FILTER (WHERE PeriodId NOT IN (SELECT PeriodId FROM periods)) AS orphan_period_rows
  FROM datapoints GROUP BY SolutionId
), u AS (
  SELECT SolutionId, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM datapoints) GROUP BY SolutionId
), c AS (
  SELECT SolutionId, count(*) AS conflicting_keys FROM (
    SELECT SolutionId, SeriesId, PeriodId FROM datapoints WHERE Value IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT Value) >= 2) GROUP BY SolutionId
), s AS (
  SELECT SolutionId, count(*) AS series,
         count(*) FILTER (WHERE SeriesId NOT IN (SELECT SeriesId FROM datapoints)) AS series_without_data
  FROM fullkeyinfo GROUP BY SolutionId
)
SELECT ids.SolutionId, coalesce(d.data_rows, 0) AS data_rows,
       coalesce(d.data_rows - u.distinct_rows, 0) AS repeated_rows,
       coalesce(c.conflicting_keys, 0) AS conflicting_keys,
       coalesce(d.orphan_series_rows, 0) AS orphan_series_rows,
       coalesce(d.orphan_period_rows, 0) AS orphan_period_rows,
       coalesce(d.null_values, 0) AS null_values, coalesce(s.series, 0) AS series,
       coalesce(s.series_without_data, 0) AS series_without_data
FROM ids LEFT JOIN d USING (SolutionId) LEFT JOIN u USING (SolutionId) LEFT JOIN c USING (SolutionId)
LEFT JOIN s USING (SolutionId)
