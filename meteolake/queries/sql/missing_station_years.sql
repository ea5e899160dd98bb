WITH candidates AS (
    SELECT dataset, id AS base, unnest(range(1972, 2025))::INT AS file_year
    FROM (SELECT id, unnest(['DIA', 'MES']) AS dataset FROM {{load_stations}})
)
SELECT
    *,
    CASE WHEN format('{}/base={}/year={}', dataset, base, file_year)
            IN (SELECT regexp_extract(file_path, '^.*/year=\d{4}') FROM lake_files)
        THEN 'open' ELSE 'missing' END AS reason
FROM candidates
WHERE reason = 'missing' OR file_year >= 2023
