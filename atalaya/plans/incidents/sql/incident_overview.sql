SELECT
    (SELECT count(*) FROM cleaned_reports) AS total_rows,
    count(*)::INT AS total_columns,
    string_agg(
        column_name || ' '
            || MAP {'VARCHAR': 'string', 'INTEGER': 'int', 'DATE': 'date'}[column_type],
        ', '
    ) AS "columns"
FROM (DESCRIBE SELECT * FROM cleaned_reports)
