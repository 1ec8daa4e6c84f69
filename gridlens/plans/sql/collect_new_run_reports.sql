-- Category report rows of each simulation whose current status is a success, tagged with the simulation.
WITH d AS (
  SELECT DISTINCT simulation_id, execution_id, observed_at, seq, status, solution_ids FROM run_status
), o AS (
  SELECT *, lag(status) OVER w AS prev,
         coalesce(sum(CASE WHEN status IN ('CompletedSuccess', 'Failed', 'Cancelled', 'CompletedError') THEN 1 ELSE 0 END)
                  OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS terminal_before
  FROM d WINDOW w AS (PARTITION BY simulation_id ORDER BY observed_at, seq)
), c AS (
  SELECT * FROM o WHERE (prev IS NULL OR status <> prev) AND terminal_before = 0
), l AS (
  SELECT *, row_number() OVER (PARTITION BY simulation_id ORDER BY observed_at DESC, seq DESC) AS rn FROM c
), ready AS (
  SELECT simulation_id, solution_ids[1] AS SolutionId FROM l
  WHERE rn = 1 AND status = 'CompletedSuccess' AND solution_ids[1] IS NOT NULL
), s AS (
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
), r AS (
  SELECT t.SolutionId, t.PhaseName, t.BandId, t.PeriodTypeName, t.ParentObjectCategoryName, t.ParentObjectName,
         t.ChildObjectCategoryName, t.ParentClassName, t.CollectionName, t.ChildClassName, t.PropertyName,
         t.UnitValue, t.TimesliceName, t.ModelName, t.SampleId, t.SampleName,
         p.StartDate, p.EndDate, TIMESTAMP '2026-09-01 00:00:00' AS SolutionDate, t.TotalValue
  FROM t JOIN periods p ON p.PeriodId = t.PeriodId
)
SELECT ready.simulation_id, r.* FROM ready JOIN r ON r.SolutionId = ready.SolutionId
