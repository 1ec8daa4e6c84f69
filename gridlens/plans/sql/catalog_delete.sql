-- Catalog entries after deleting the results folders.
SELECT path, is_versioned,
       CASE WHEN regexp_full_match(path, '^Projects/.*/Results/.*$') THEN true ELSE is_deleted END AS is_deleted
FROM catalog_entries
WHERE NOT (regexp_full_match(path, '^Projects/.*/Results/.*$') AND NOT is_versioned)
