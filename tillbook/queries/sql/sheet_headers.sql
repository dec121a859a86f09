-- Each delivered file's lines, and the names in the first of them.
SELECT sheet_no, source_sheet, lines,
       [regexp_replace(piece, '(?s)^"(.*)"$', '\1') FOR piece IN split(header, ',') IF header != '']
           AS names
FROM (
    SELECT *, regexp_split_to_array(coalesce(content, ''), '\r?\n') AS lines,
           regexp_replace(lines[1], '^\x{FEFF}', '') AS header
    FROM sheet_files
)
