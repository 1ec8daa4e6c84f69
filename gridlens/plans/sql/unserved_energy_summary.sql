-- Hours with unserved energy, total and peak per solution, region and sample (band 1, known periods).
WITH v AS (
  SELECT DISTINCT s.SolutionId, s.ChildObjectName AS Region, s.SampleName, s.SeriesId, d.PeriodId, d.Value
  FROM fullkeyinfo s JOIN datapoints d ON d.SeriesId = s.SeriesId
  WHERE s.PeriodTypeName = 'Interval' AND s.PhaseName = 'ST' AND s.ChildClassName = 'Region'
    AND s.PropertyName = 'Unserved Energy' AND s.BandId = 1
), hours AS (
  SELECT SolutionId, Region, SampleName, sum(h) AS n
  FROM (SELECT DISTINCT v.SolutionId, v.Region, v.SampleName, PeriodId, date_diff('second', StartDate, EndDate) / 3600.0 AS h
        FROM v JOIN periods USING (PeriodId) WHERE Value > 0)
  GROUP BY ALL
)
SELECT v.SolutionId, v.Region, v.SampleName, coalesce(max(n), 0)::DOUBLE AS hours_unserved,
       sum(Value) AS unserved_total, max(Value) AS peak_unserved
FROM v JOIN periods USING (PeriodId)
LEFT JOIN hours h ON h.SolutionId IS NOT DISTINCT FROM v.SolutionId AND h.Region IS NOT DISTINCT FROM v.Region
  AND h.SampleName IS NOT DISTINCT FROM v.SampleName
GROUP BY v.SolutionId, v.Region, v.SampleName
