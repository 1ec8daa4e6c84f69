-- Monthly generation by category of each scenario run against the base-case run.
WITH m AS (
  WITH r AS (
    WITH s AS (
      SELECT * FROM fullkeyinfo
      WHERE PeriodTypeName = 'Interval' AND PhaseName = 'ST' AND ParentClassName = 'System'
        AND ChildClassName = 'Generator' AND PropertyName IN ('Generation', 'Available Capacity')
    ), t AS (
      SELECT s.SolutionId, s.PhaseName, s.BandId, s.PeriodTypeName, s.ParentObjectCategoryName, s.ParentObjectName,
             s.ChildObjectCategoryName, s.ParentClassName, s.CollectionName, s.ChildClassName, s.PropertyName,
             s.UnitValue, s.TimesliceName, s.ModelName, s.SampleId, s.SampleName,
             d.PeriodId, SUM(d.Value) AS TotalValue
      FROM s JOIN datapoints d ON d.SeriesId = s.SeriesId
      GROUP BY ALL
    )
    SELECT t.SolutionId, t.PhaseName, t.BandId, t.PeriodTypeName, t.ParentObjectCategoryName, t.ParentObjectName,
             t.ChildObjectCategoryName, t.ParentClassName, t.CollectionName, t.ChildClassName, t.PropertyName,
             t.UnitValue, t.TimesliceName, t.ModelName, t.SampleId, t.SampleName,
           p.StartDate, p.EndDate, TIMESTAMP '2026-09-01 00:00:00' AS SolutionDate, t.TotalValue
    FROM t JOIN periods p ON p.PeriodId = t.PeriodId
  )
  SELECT SolutionId, ChildObjectCategoryName, PropertyName, CAST(date_trunc('month', StartDate) AS TIMESTAMP) AS Month, SUM(TotalValue) AS Total
  FROM r WHERE BandId = 1
  GROUP BY ALL
), g AS (
  SELECT SolutionId, ChildObjectCategoryName, Month, Total FROM m WHERE PropertyName = 'Generation'
), b AS (
  SELECT ChildObjectCategoryName, Month, Total FROM g WHERE SolutionId = '5e0b7c1a-9d42-4f6e-b8a3-00000000b45e'
), s AS (
  SELECT * FROM g WHERE SolutionId <> '5e0b7c1a-9d42-4f6e-b8a3-00000000b45e'
), k AS (
  SELECT SolutionId, ChildObjectCategoryName, Month FROM s
  UNION
  SELECT x.SolutionId, b.ChildObjectCategoryName, b.Month FROM (SELECT DISTINCT SolutionId FROM s) x, b
)
SELECT k.SolutionId, k.ChildObjectCategoryName, k.Month, s.Total AS total, b.Total AS base_total,
       s.Total - b.Total AS delta
FROM k
LEFT JOIN s ON s.SolutionId = k.SolutionId AND s.Month = k.Month
           AND s.ChildObjectCategoryName IS NOT DISTINCT FROM k.ChildObjectCategoryName
LEFT JOIN b ON b.Month = k.Month AND b.ChildObjectCategoryName IS NOT DISTINCT FROM k.ChildObjectCategoryName
