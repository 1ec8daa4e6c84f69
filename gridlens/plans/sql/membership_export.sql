-- Membership ids resolved to class, collection and object names.
SELECT pc.Name AS parent_class, cc.Name AS child_class, co.Name AS collection, po.Name AS parent_object,
       ch.Name AS child_object, '' AS subcollection_name
FROM t_membership m
JOIN t_class pc ON pc.class_id = m.parent_class_id
JOIN t_class cc ON cc.class_id = m.child_class_id
JOIN t_collection co ON co.collection_id = m.collection_id
JOIN t_object po ON po.object_id = m.parent_object_id
JOIN t_object ch ON ch.object_id = m.child_object_id
