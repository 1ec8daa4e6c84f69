-- The two smallest series ids of every solution.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY SolutionId ORDER BY SeriesId) AS rn FROM fullkeyinfo
) WHERE rn <= 2
