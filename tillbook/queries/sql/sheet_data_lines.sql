-- uses: sheet_headers, sheet_schema_gate, sheet_checksum_gate
-- The non-empty data lines of the files that pass both gates.
SELECT *, regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){8}') AS is_good
FROM (
    SELECT sheet_no, source_sheet, names, generate_subscripts(lines, 1) AS source_row_number,
           unnest(lines) AS line_text
    FROM sheet_headers
    WHERE sheet_no IN (SELECT sheet_no FROM sheet_schema_gate WHERE accepted)
      AND sheet_no IN (SELECT sheet_no FROM sheet_checksum_gate WHERE status != 'MISMATCH')
)
WHERE source_row_number > 1 AND line_text != ''
