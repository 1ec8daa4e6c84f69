-- Every ancestor of every object over valid, distinct, non-self edges, with the fewest hops.
WITH RECURSIVE e AS (
  SELECT DISTINCT parent_object_id AS parent, child_object_id AS child FROM t_membership
  WHERE parent_object_id <> child_object_id
    AND parent_object_id IN (SELECT object_id FROM t_object)
    AND child_object_id IN (SELECT object_id FROM t_object)
), walk(object_id, ancestor_id, depth) USING KEY (object_id, ancestor_id) AS (
  SELECT child, parent, 1 FROM e
  UNION
  SELECT w.object_id, e.parent, w.depth + 1 FROM walk w JOIN e ON e.child = w.ancestor_id
  WHERE NOT EXISTS (SELECT 1 FROM recurring.walk r WHERE r.object_id = w.object_id AND r.ancestor_id = e.parent)
)
SELECT object_id, ancestor_id, CAST(depth AS INTEGER) AS depth FROM walk
