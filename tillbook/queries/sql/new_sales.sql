-- uses: merged_lines
SELECT * EXCLUDE action FROM merged_lines WHERE action = 'INSERTED' AND record_status = 'SALE'
