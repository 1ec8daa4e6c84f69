-- Series-by-series system values whose period is known, repeats and NULLs kept.
SELECT s.SolutionId, s.PhaseName, s.BandId, s.PeriodTypeName, s.ChildObjectName, s.ChildObjectCategoryName,
       s.ParentClassName, s.CollectionName, s.ChildClassName, s.PropertyName, s.UnitValue, s.TimesliceName,
       s.ModelName, s.SampleId, s.SampleName, d.PeriodId, d.Value
FROM fullkeyinfo s
JOIN datapoints d ON d.SeriesId = s.SeriesId
JOIN periods p ON p.PeriodId = d.PeriodId
WHERE s.PeriodTypeName = 'Interval' AND s.PhaseName = 'ST' AND s.ParentClassName = 'System'
  AND s.PropertyName IN ('Load', 'Generation', 'Dump Energy', 'Price', 'Generation Capacity')
