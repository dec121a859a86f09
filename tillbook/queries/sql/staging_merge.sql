-- uses: merged_lines
SELECT source_line_id, record_status, line_revenue, action FROM merged_lines
