-- Live catalog paths matching the script or archive globs.
SELECT path, is_versioned FROM catalog_entries
WHERE NOT is_deleted
  AND (regexp_full_match(path, '^Projects/[^/]*/Scripts/[^/]*\.py$') OR regexp_full_match(path, '^Projects/.*/Archive/.*$'))
