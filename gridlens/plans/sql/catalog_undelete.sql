-- Catalog entries after restoring the model folders.
SELECT path, is_versioned,
       CASE WHEN regexp_full_match(path, '^Projects/.*/Models/.*$') AND is_versioned THEN false ELSE is_deleted END
         AS is_deleted
FROM catalog_entries
