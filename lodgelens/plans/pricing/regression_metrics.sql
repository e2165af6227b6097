WITH e AS (
    SELECT greatest(pred_vnd, 0.0) AS p, actual AS a FROM @regression_error_rows@
)
SELECT count(a) AS n,
    round(avg(abs(p - a)), 2) AS mae,
    round(sqrt(avg((p - a) * (p - a))), 2) AS rmse,
    round(100 * avg(abs(p - a) / a) FILTER (WHERE a > 0), 4) AS mape,
    round(sqrt(avg((ln(1 + p) - ln(1 + a)) * (ln(1 + p) - ln(1 + a)))), 6) AS rmsle,
    round(CASE WHEN count(a) >= 2 AND var_pop(a) <> 0
               THEN 1 - avg((p - a) * (p - a)) / var_pop(a) END, 6) AS r2,
    round(quantile_cont(abs(p - a), 0.5), 2) AS median_abs_error,
    round(quantile_cont(abs(p - a), 0.9), 2) AS p90_abs_error
FROM e
