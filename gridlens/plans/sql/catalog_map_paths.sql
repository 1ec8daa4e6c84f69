-- Local and catalog path of each mirror file.
SELECT local_root, rel_path,
       CASE WHEN contains(local_root, '\') THEN local_root || '\' || replace(rel_path, '/', '\')
            ELSE local_root || '/' || rel_path END AS local_path,
       remote_root || '/' || rel_path AS path
FROM local_files
