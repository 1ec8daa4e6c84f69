-- What each fuel's generation earned per unit, at the mean regional price of its period.
WITH known AS (
  SELECT f.SolutionId, f.SampleId, f.ChildClassName, f.PropertyName, f.ChildObjectCategoryName, d.*
  FROM (SELECT SeriesId, PeriodId, max_by(Value, {'f': dataFileId, 'v': Value}) AS Value FROM datapoints
        WHERE Value IS NOT NULL GROUP BY SeriesId, PeriodId) d
  JOIN fullkeyinfo f ON f.SeriesId = d.SeriesId
  WHERE d.PeriodId IN (SELECT PeriodId FROM periods) AND f.PeriodTypeName = 'Interval' AND f.PhaseName = 'ST'
    AND f.ParentClassName = 'System' AND f.BandId = 1
), price AS (
  SELECT SolutionId, SampleId, PeriodId, avg(Value) AS price FROM known
  WHERE ChildClassName = 'Region' AND PropertyName = 'Price' GROUP BY ALL
)
SELECT SolutionId, ChildObjectCategoryName, sum(Value) AS generation, sum(Value * price) AS revenue,
       CASE WHEN sum(Value) <> 0 THEN sum(Value * price) / sum(Value) END AS capture_price
FROM known JOIN price USING (SolutionId, SampleId, PeriodId)
WHERE ChildClassName = 'Generator' AND PropertyName = 'Generation'
GROUP BY SolutionId, ChildObjectCategoryName
