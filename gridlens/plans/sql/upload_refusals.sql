-- Offered local files that an upload round does not store, with the first reason that holds.
WITH offered AS (
  SELECT *, remote_root || '/' || rel_path AS path,
         row_number() OVER (PARTITION BY remote_root || '/' || rel_path, checksum IS NULL
                            ORDER BY modified_at DESC, local_root, rel_path) AS place
  FROM local_files
), latest AS (
  SELECT path, arg_max(checksum, version) AS checksum FROM file_versions
  WHERE path IN (SELECT path FROM catalog_entries WHERE NOT is_deleted) GROUP BY path
)
SELECT o.local_root, o.rel_path, o.path,
       CASE WHEN o.checksum IS NULL THEN 'no_checksum' WHEN place > 1 THEN 'superseded'
            WHEN o.checksum = l.checksum THEN 'identical' END AS reason
FROM offered o LEFT JOIN latest l ON l.path = o.path
WHERE reason IS NOT NULL
