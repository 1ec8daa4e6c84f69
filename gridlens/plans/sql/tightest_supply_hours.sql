-- The ten periods per solution and sample with the least available capacity above load.
WITH known AS (
  SELECT f.SolutionId, f.SampleId, f.ChildClassName, d.*
  FROM (SELECT SeriesId, PeriodId, max_by(Value, {'f': dataFileId, 'v': Value}) AS Value FROM datapoints
        WHERE Value IS NOT NULL GROUP BY SeriesId, PeriodId) d
  JOIN fullkeyinfo f ON f.SeriesId = d.SeriesId
  WHERE f.PeriodTypeName = 'Interval' AND f.PhaseName = 'ST' AND f.ParentClassName = 'System' AND f.BandId = 1
    AND (f.ChildClassName, f.PropertyName) IN (('Region', 'Load'), ('Generator', 'Available Capacity'))
), margins AS (
  SELECT SolutionId, SampleId, PeriodId, sum(Value) FILTER (ChildClassName = 'Region') AS load,
         sum(Value) FILTER (ChildClassName = 'Generator') AS capacity, capacity - load AS margin
  FROM known GROUP BY SolutionId, SampleId, PeriodId
)
SELECT SolutionId, SampleId,
       CAST(row_number() OVER (PARTITION BY SolutionId, SampleId ORDER BY margin, PeriodId) AS INTEGER) AS position,
       PeriodId, StartDate, load, capacity, margin
FROM margins JOIN periods USING (PeriodId) WHERE margin IS NOT NULL
QUALIFY position <= 10
