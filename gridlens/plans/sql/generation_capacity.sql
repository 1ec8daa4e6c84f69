-- Every generator generation and capacity value with its series description.
SELECT s.*, d.PeriodId, d.Value
FROM fullkeyinfo s JOIN datapoints d ON d.SeriesId = s.SeriesId
WHERE s.PeriodTypeName = 'Interval' AND s.PhaseName = 'ST' AND s.ParentClassName = 'System'
    AND s.ChildClassName = 'Generator' AND s.PropertyName IN ('Generation', 'Available Capacity')
