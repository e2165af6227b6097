WITH e AS (
    SELECT greatest(pred_vnd, 0.0) AS p, actual AS a, route,
        CASE WHEN actual >= 30000000 THEN '>30M' WHEN actual >= 10000000 THEN '10M-30M'
             ELSE '<10M' END AS segment
    FROM @regression_error_rows@
), x AS (
    SELECT 'overall' AS slice_type, '<all>' AS slice, p, a FROM e
    UNION ALL SELECT 'true_segment', segment, p, a FROM e
    UNION ALL SELECT 'route', route, p, a FROM e
), names AS (
    SELECT * FROM (VALUES ('overall', '<all>'), ('true_segment', '<10M'), ('true_segment', '10M-30M'),
        ('true_segment', '>30M'), ('route', '<10M'), ('route', '10M-30M_like'), ('route', '>30M_like'))
        AS v(slice_type, slice)
), m AS (
    SELECT slice_type, slice, count(a) AS n,
        round(avg(abs(p - a)), 2) AS mae,
        round(sqrt(avg((p - a) * (p - a))), 2) AS rmse,
        round(100 * avg(abs(p - a) / a) FILTER (WHERE a > 0), 4) AS mape,
        round(CASE WHEN count(a) >= 2 AND var_pop(a) <> 0
                   THEN 1 - avg((p - a) * (p - a)) / var_pop(a) END, 6) AS r2,
        round(quantile_cont(abs(p - a), 0.5), 2) AS median_abs_error,
        round(avg(CASE WHEN p < a THEN 1.0 ELSE 0.0 END) FILTER (WHERE a > 0), 6) AS under_rate,
        round(quantile_cont(p / a, 0.5) FILTER (WHERE a > 0), 6) AS median_ratio,
        count(*) FILTER (WHERE a > 0 AND p / a < 0.5) AS severe_count
    FROM x GROUP BY slice_type, slice
)
SELECT names.slice_type, names.slice, coalesce(m.n, 0) AS n, m.mae, m.rmse, m.mape, m.r2,
    m.median_abs_error, m.under_rate, m.median_ratio, coalesce(m.severe_count, 0) AS severe_count
FROM names LEFT JOIN m USING (slice_type, slice)
