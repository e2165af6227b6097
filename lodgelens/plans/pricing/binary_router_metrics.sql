WITH e AS (
    SELECT r.actual AS a, o.is_high_route, t.route
    FROM @regression_error_rows@ r
    JOIN @route_with_override@ o USING (listing_id)
    JOIN @route_luxury_tail@ t USING (listing_id)
    WHERE r.actual > 0
), x AS (
    SELECT 'high' AS router, (a >= 10000000) AS truth, is_high_route = 1 AS decision FROM e
    UNION ALL
    SELECT 'tail', a >= 30000000, route = '>30M_like' FROM e WHERE a >= 10000000
), names AS (
    SELECT * FROM (VALUES ('high'), ('tail')) AS v(router)
), c AS (
    SELECT names.router,
        count(x.router) FILTER (WHERE truth AND decision) AS tp,
        count(x.router) FILTER (WHERE NOT truth AND decision) AS fp,
        count(x.router) FILTER (WHERE truth AND NOT decision) AS fn,
        count(x.router) FILTER (WHERE NOT truth AND NOT decision) AS tn
    FROM names LEFT JOIN x USING (router) GROUP BY names.router
), r AS (
    SELECT *,
        CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS pr,
        CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS rc
    FROM c
)
SELECT router, tp, fp, fn, tn,
    round(pr, 6) AS precision, round(rc, 6) AS recall,
    round(CASE WHEN pr + rc = 0 THEN 0.0 ELSE 2 * pr * rc / (pr + rc) END, 6) AS f1,
    round(CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE (tp + tn) / (tp + fp + fn + tn) END, 6) AS accuracy
FROM r
