-- uses: sheet_data_lines
SELECT sheet_no, source_sheet, source_row_number, line_text FROM sheet_data_lines WHERE NOT is_good
