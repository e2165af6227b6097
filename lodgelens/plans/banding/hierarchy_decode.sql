WITH h AS (
    SELECT listing_id, experiment_name, stage_proba AS s, low_proba AS lo, high_proba AS hi,
        [stage_proba[1] * low_proba[1], stage_proba[1] * low_proba[2], stage_proba[2],
         stage_proba[3] * high_proba[1], stage_proba[3] * high_proba[2]] AS raw
    FROM (SELECT DISTINCT ON (experiment_name, listing_id) * FROM class_scores) WHERE model_family = 'hierarchical'
), t AS (
    SELECT *, raw[1] + raw[2] + raw[3] + raw[4] + raw[5] AS total FROM h
)
SELECT listing_id, experiment_name,
    (CASE WHEN s[1] >= s[2] AND s[1] >= s[3] THEN CASE WHEN lo[1] >= lo[2] THEN 0 ELSE 1 END
          WHEN s[2] >= s[3] THEN 2
          ELSE CASE WHEN hi[1] >= hi[2] THEN 3 ELSE 4 END END)::INTEGER AS pred_class,
    CASE WHEN total = 0 THEN [0.2, 0.2, 0.2, 0.2, 0.2]::DOUBLE[]
         ELSE list_transform(raw, lambda x: x / total) END AS class_proba
FROM t
