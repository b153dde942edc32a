-- Each header and non-blank line with the list of its fields, unquoted; empty fields are null.
SELECT
    file_id,
    line_no,
    list_transform(
        regexp_extract_all(ltrim(line_text, chr(65279)) || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: nullif(
            CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, ''
        )
    ) AS fields
FROM theft_csv_lines
WHERE line_no = 1 OR regexp_matches(line_text, '\S')
