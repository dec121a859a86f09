SELECT sheet_no, source_sheet, coalesce(strlen(content), 0) AS size_bytes,
       CASE lower(declared_sha256) = sha256(coalesce(content, ''))
           WHEN true THEN 'MATCH' WHEN false THEN 'MISMATCH' ELSE 'UNDECLARED'
       END AS status
FROM sheet_files
