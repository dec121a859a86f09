-- uses: judged_lines
SELECT source_line_id, COLUMNS('_flag$'), record_status FROM judged_lines WHERE copy_no = 1
