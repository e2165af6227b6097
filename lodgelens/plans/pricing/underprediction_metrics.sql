WITH e AS (
    SELECT greatest(pred_vnd, 0.0) AS p, actual AS a FROM @regression_error_rows@ WHERE actual > 0
)
SELECT count(*) AS n,
    round(avg(CASE WHEN p < a THEN 1.0 ELSE 0.0 END), 6) AS under_rate,
    round(avg(p - a), 2) AS mean_signed_error,
    round(quantile_cont(p / a, 0.5), 6) AS median_ratio,
    round(quantile_cont(p / a, 0.1), 6) AS p10_ratio,
    round(quantile_cont(greatest(a - p, 0.0), 0.9), 2) AS p90_shortfall,
    count(*) FILTER (WHERE p / a < 0.5) AS severe_count
FROM e
