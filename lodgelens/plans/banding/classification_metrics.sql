WITH e AS (
    SELECT * FROM @classification_error_rows@ WHERE actual_class IS NOT NULL AND pred_class IS NOT NULL
), b AS (
    SELECT x.experiment_name, r.v::INTEGER AS band
    FROM (SELECT DISTINCT experiment_name FROM e) x, range(5) r(v)
), c AS (
    SELECT b.experiment_name, b.band,
        count(*) FILTER (WHERE e.actual_class = b.band AND e.pred_class = b.band) AS tp,
        count(*) FILTER (WHERE e.actual_class = b.band) AS support,
        count(*) FILTER (WHERE e.pred_class = b.band) AS predicted
    FROM b JOIN e USING (experiment_name)
    GROUP BY b.experiment_name, b.band
), s AS (
    SELECT *,
        CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS pr,
        CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS rc
    FROM c
), f AS (
    SELECT *, CASE WHEN pr + rc = 0 THEN 0.0 ELSE 2 * pr * rc / (pr + rc) END AS f1 FROM s
)
SELECT experiment_name, band, round(pr, 6) AS precision, round(rc, 6) AS recall, round(f1, 6) AS f1,
    support,
    round(sum(tp) OVER w / sum(support) OVER w, 6) AS accuracy,
    round(avg(CASE WHEN support > 0 THEN rc END) OVER w, 6) AS balanced_accuracy,
    round(avg(CASE WHEN support > 0 OR predicted > 0 THEN f1 END) OVER w, 6) AS macro_f1,
    round(sum(f1 * support) OVER w / sum(support) OVER w, 6) AS weighted_f1
FROM f
WINDOW w AS (PARTITION BY experiment_name)
