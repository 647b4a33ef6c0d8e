-- The id prefixes in the file names, in order.
SELECT bucket, count(DISTINCT file_path) AS files,
    (row_number() OVER (ORDER BY bucket))::INT AS position
FROM (
    SELECT file_path,
        unnest(regexp_extract_all(split_part(file_path, '/', -1), 'NCT[0-9]{4}')) AS bucket
    FROM study_files
)
GROUP BY bucket
