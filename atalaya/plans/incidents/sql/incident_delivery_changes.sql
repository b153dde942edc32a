WITH compared AS (
    SELECT
        file_name,
        file_id,
        lag(file_id) OVER (PARTITION BY file_name ORDER BY received_at, file_id) AS prev_file_id
    FROM theft_csv_files
    QUALIFY prev_file_id IS NOT NULL
)
SELECT
    compared.*,
    records.* EXCLUDE (file_id, line_no),
    count(*) FILTER (records.file_id = prev_file_id) AS copies_before,
    count(*) FILTER (records.file_id = compared.file_id) AS copies_after
FROM compared
JOIN csv_records AS records ON records.file_id IN (compared.file_id, prev_file_id)
GROUP BY ALL
HAVING copies_before != copies_after
