SELECT
    file_path[:-length('/data.json.gz') - 1] AS folder,
    CASE WHEN min(modified_at) < '2024-03-01 00:00:00+00' THEN 'rewritten' ELSE 'new' END AS status,
    count(*) FILTER (modified_at >= '2024-03-01 00:00:00+00') AS n_uploads,
    max(modified_at) AS modified_at
FROM lake_files
WHERE file_path LIKE '%/data.json.gz'
GROUP BY file_path
HAVING n_uploads > 0
