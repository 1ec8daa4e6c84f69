-- Memberships whose ids point at a missing class, collection or object, one row per role.
SELECT membership_id, 'parent_class' AS role, parent_class_id AS missing_id FROM t_membership
WHERE parent_class_id NOT IN (SELECT class_id FROM t_class)
UNION ALL
SELECT membership_id, 'child_class', child_class_id FROM t_membership
WHERE child_class_id NOT IN (SELECT class_id FROM t_class)
UNION ALL
SELECT membership_id, 'collection', collection_id FROM t_membership
WHERE collection_id NOT IN (SELECT collection_id FROM t_collection)
UNION ALL
SELECT membership_id, 'parent_object', parent_object_id FROM t_membership
WHERE parent_object_id NOT IN (SELECT object_id FROM t_object)
UNION ALL
SELECT membership_id, 'child_object', child_object_id FROM t_membership
WHERE child_object_id NOT IN (SELECT object_id FROM t_object)
