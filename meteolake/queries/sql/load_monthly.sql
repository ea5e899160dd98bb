SELECT
    base, fecha, e, evap, glo, hr, inso, n_cub, n_des, n_fog, n_gra, n_llu, n_nie, n_nub, n_tor,
    np_001, np_010, np_100, np_300, nt_00, nt_30, nv_0050, nv_0100, nv_1000, nw_55, nw_91,
    p_mes, p_sol, q_mar, q_med, ti_max, tm_max, tm_mes, tm_min, ts_10, ts_20, ts_50, ts_min,
    w_med, w_rec
FROM {{decoded_monthly_lines}}
WHERE fecha IS NOT NULL AND has_measure AND base IN (SELECT id FROM {{load_stations}})
QUALIFY row_number() OVER (PARTITION BY base, fecha ORDER BY landed_at DESC, line_id DESC) = 1
