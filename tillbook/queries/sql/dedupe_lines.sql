-- uses: judged_lines
SELECT source_line_id, source_sheet, source_row_number, duplicates_removed
FROM judged_lines
WHERE copy_no = 1
