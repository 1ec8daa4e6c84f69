-- Category sums per solution, labels and period id, before the period lookup.
SELECT s.SolutionId, s.PhaseName, s.BandId, s.PeriodTypeName, s.ParentObjectCategoryName, s.ParentObjectName,
         s.ChildObjectCategoryName, s.ParentClassName, s.CollectionName, s.ChildClassName, s.PropertyName,
         s.UnitValue, s.TimesliceName, s.ModelName, s.SampleId, s.SampleName,
       d.PeriodId, SUM(d.Value) AS TotalValue
FROM fullkeyinfo s JOIN datapoints d ON d.SeriesId = s.SeriesId
WHERE s.PeriodTypeName = 'Interval' AND s.PhaseName = 'ST' AND s.ParentClassName = 'System'
    AND s.ChildClassName = 'Generator' AND s.PropertyName IN ('Generation', 'Available Capacity')
GROUP BY ALL
