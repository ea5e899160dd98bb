SELECT
    file_path, split_part(file_path, '/', 1) AS dataset,
    CASE
        WHEN file_path LIKE '%.json.gz' THEN 'data' WHEN file_path LIKE '%.txt.gz' THEN 'marker'
        WHEN file_path LIKE '%.xml.gz' THEN 'source' ELSE 'other'
    END AS file_kind,
    regexp_extract_all(file_path, '/base=([^/]*)/', 1)[1] AS base,
    regexp_extract_all(file_path, '/year=(\d{4})', 1)[1]::INT AS file_year,
    modified_at, strlen(body) AS n_bytes
FROM {{current_lake_files}}
WHERE file_path LIKE '%.gz'
