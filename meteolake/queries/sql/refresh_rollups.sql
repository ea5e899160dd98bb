SELECT
    relation_name, provincia, count(*) AS n_rows, min(fecha) AS first_date, max(fecha) AS last_date
FROM (
    SELECT 'prov_dias' AS relation_name, provincia, fecha FROM {{province_daily}}
    UNION ALL SELECT 'prov_semanas', provincia, lunes FROM {{province_weekly}}
    UNION ALL SELECT 'mun_prediccion', provincia, fecha FROM {{municipality_forecast}}
    UNION ALL SELECT 'prov_prediccion', provincia, fecha FROM {{province_forecast}}
    UNION ALL SELECT 'prov_semana_prediccion', provincia, NULL FROM {{province_outlook}}
)
GROUP BY ALL
