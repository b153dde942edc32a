WITH latest AS (
    SELECT file_id, file_name
    FROM theft_csv_files
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, file_id DESC) = 1
)
SELECT file_name, csv_records.*
FROM latest
JOIN csv_records USING (file_id)
