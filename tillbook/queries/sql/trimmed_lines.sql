-- The raw lines with Unicode white space taken off both ends of every cell.
SELECT sheet_no, source_sheet, source_row_number,
       regexp_replace(COLUMNS(* EXCLUDE (sheet_no, source_sheet, source_row_number)),
                      '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS "\0"
FROM invoice_lines
