WITH r AS (
    SELECT DISTINCT ON (request_id) request_id, raw_query, lower(coalesce(raw_query, '')) AS t FROM requests
), i AS (
    SELECT request_id, raw_query,
        CASE WHEN contains(t, 'da nang') OR contains(t, 'danang') THEN 'Da Nang' WHEN contains(t, 'nha trang') THEN 'Nha Trang' WHEN contains(t, 'ho chi minh') OR contains(t, 'sai gon') OR contains(t, 'saigon') THEN 'Ho Chi Minh City' WHEN contains(t, 'ha noi') OR contains(t, 'hanoi') THEN 'Ha Noi' WHEN contains(t, 'da lat') OR contains(t, 'dalat') THEN 'Da Lat' WHEN contains(t, 'phu quoc') THEN 'Phu Quoc' END AS destination,
        CASE WHEN regexp_matches(t, '([0-9]+)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(?:nguoi|people|guests|khach)') THEN TRY_CAST(regexp_extract(t, '([0-9]+)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(?:nguoi|people|guests|khach)', 1) AS INTEGER)
             WHEN regexp_matches(t, 'for[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+([0-9]+)') THEN TRY_CAST(regexp_extract(t, 'for[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+([0-9]+)', 1) AS INTEGER) END AS guest_count,
        CASE WHEN regexp_matches(t, '([0-9]+(?:[.,][0-9]+)?)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(?:-|to|den)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([0-9]+(?:[.,][0-9]+)?)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(trieu|m|million|k|nghin)?') THEN (CASE WHEN regexp_extract(t, '([0-9]+(?:[.,][0-9]+)?)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(?:-|to|den)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([0-9]+(?:[.,][0-9]+)?)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(trieu|m|million|k|nghin)?', 3) IN ('trieu', 'm', 'million') THEN TRY_CAST(replace(regexp_extract(t, '([0-9]+(?:[.,][0-9]+)?)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(?:-|to|den)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([0-9]+(?:[.,][0-9]+)?)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(trieu|m|million|k|nghin)?', 1), ',', '.') AS DOUBLE) * 1000000.0 WHEN regexp_extract(t, '([0-9]+(?:[.,][0-9]+)?)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(?:-|to|den)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([0-9]+(?:[.,][0-9]+)?)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(trieu|m|million|k|nghin)?', 3) IN ('k', 'nghin') THEN TRY_CAST(replace(regexp_extract(t, '([0-9]+(?:[.,][0-9]+)?)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(?:-|to|den)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([0-9]+(?:[.,][0-9]+)?)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(trieu|m|million|k|nghin)?', 1), ',', '.') AS DOUBLE) * 1000.0 ELSE TRY_CAST(replace(regexp_extract(t, '([0-9]+(?:[.,][0-9]+)?)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(?:-|to|den)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([0-9]+(?:[.,][0-9]+)?)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(trieu|m|million|k|nghin)?', 1), ',', '.') AS DOUBLE) END)
             WHEN regexp_matches(t, '(?:under|duoi|max)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([0-9]+(?:[.,][0-9]+)?)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(trieu|m|million|k|nghin)?') THEN NULL
             WHEN regexp_matches(t, '(?:around|khoang)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([0-9]+(?:[.,][0-9]+)?)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(trieu|m|million|k|nghin)?') THEN (CASE WHEN regexp_extract(t, '(?:around|khoang)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([0-9]+(?:[.,][0-9]+)?)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(trieu|m|million|k|nghin)?', 2) IN ('trieu', 'm', 'million') THEN TRY_CAST(replace(regexp_extract(t, '(?:around|khoang)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([0-9]+(?:[.,][0-9]+)?)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(trieu|m|million|k|nghin)?', 1), ',', '.') AS DOUBLE) * 1000000.0 WHEN regexp_extract(t, '(?:around|khoang)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([0-9]+(?:[.,][0-9]+)?)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(trieu|m|million|k|nghin)?', 2) IN ('k', 'nghin') THEN TRY_CAST(replace(regexp_extract(t, '(?:around|khoang)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([0-9]+(?:[.,][0-9]+)?)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(trieu|m|million|k|nghin)?', 1), ',', '.') AS DOUBLE) * 1000.0 ELSE TRY_CAST(replace(regexp_extract(t, '(?:around|khoang)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([0-9]+(?:[.,][0-9]+)?)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(trieu|m|million|k|nghin)?', 1), ',', '.') AS DOUBLE) END) * 0.8 END AS budget_min_vnd,
        CASE WHEN regexp_matches(t, '([0-9]+(?:[.,][0-9]+)?)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(?:-|to|den)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([0-9]+(?:[.,][0-9]+)?)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(trieu|m|million|k|nghin)?') THEN (CASE WHEN regexp_extract(t, '([0-9]+(?:[.,][0-9]+)?)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(?:-|to|den)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([0-9]+(?:[.,][0-9]+)?)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(trieu|m|million|k|nghin)?', 3) IN ('trieu', 'm', 'million') THEN TRY_CAST(replace(regexp_extract(t, '([0-9]+(?:[.,][0-9]+)?)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(?:-|to|den)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([0-9]+(?:[.,][0-9]+)?)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(trieu|m|million|k|nghin)?', 2), ',', '.') AS DOUBLE) * 1000000.0 WHEN regexp_extract(t, '([0-9]+(?:[.,][0-9]+)?)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(?:-|to|den)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([0-9]+(?:[.,][0-9]+)?)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(trieu|m|million|k|nghin)?', 3) IN ('k', 'nghin') THEN TRY_CAST(replace(regexp_extract(t, '([0-9]+(?:[.,][0-9]+)?)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(?:-|to|den)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([0-9]+(?:[.,][0-9]+)?)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(trieu|m|million|k|nghin)?', 2), ',', '.') AS DOUBLE) * 1000.0 ELSE TRY_CAST(replace(regexp_extract(t, '([0-9]+(?:[.,][0-9]+)?)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(?:-|to|den)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([0-9]+(?:[.,][0-9]+)?)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(trieu|m|million|k|nghin)?', 2), ',', '.') AS DOUBLE) END)
             WHEN regexp_matches(t, '(?:under|duoi|max)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([0-9]+(?:[.,][0-9]+)?)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(trieu|m|million|k|nghin)?') THEN (CASE WHEN regexp_extract(t, '(?:under|duoi|max)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([0-9]+(?:[.,][0-9]+)?)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(trieu|m|million|k|nghin)?', 2) IN ('trieu', 'm', 'million') THEN TRY_CAST(replace(regexp_extract(t, '(?:under|duoi|max)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([0-9]+(?:[.,][0-9]+)?)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(trieu|m|million|k|nghin)?', 1), ',', '.') AS DOUBLE) * 1000000.0 WHEN regexp_extract(t, '(?:under|duoi|max)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([0-9]+(?:[.,][0-9]+)?)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(trieu|m|million|k|nghin)?', 2) IN ('k', 'nghin') THEN TRY_CAST(replace(regexp_extract(t, '(?:under|duoi|max)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([0-9]+(?:[.,][0-9]+)?)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(trieu|m|million|k|nghin)?', 1), ',', '.') AS DOUBLE) * 1000.0 ELSE TRY_CAST(replace(regexp_extract(t, '(?:under|duoi|max)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([0-9]+(?:[.,][0-9]+)?)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(trieu|m|million|k|nghin)?', 1), ',', '.') AS DOUBLE) END)
             WHEN regexp_matches(t, '(?:around|khoang)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([0-9]+(?:[.,][0-9]+)?)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(trieu|m|million|k|nghin)?') THEN (CASE WHEN regexp_extract(t, '(?:around|khoang)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([0-9]+(?:[.,][0-9]+)?)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(trieu|m|million|k|nghin)?', 2) IN ('trieu', 'm', 'million') THEN TRY_CAST(replace(regexp_extract(t, '(?:around|khoang)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([0-9]+(?:[.,][0-9]+)?)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(trieu|m|million|k|nghin)?', 1), ',', '.') AS DOUBLE) * 1000000.0 WHEN regexp_extract(t, '(?:around|khoang)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([0-9]+(?:[.,][0-9]+)?)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(trieu|m|million|k|nghin)?', 2) IN ('k', 'nghin') THEN TRY_CAST(replace(regexp_extract(t, '(?:around|khoang)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([0-9]+(?:[.,][0-9]+)?)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(trieu|m|million|k|nghin)?', 1), ',', '.') AS DOUBLE) * 1000.0 ELSE TRY_CAST(replace(regexp_extract(t, '(?:around|khoang)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([0-9]+(?:[.,][0-9]+)?)[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(trieu|m|million|k|nghin)?', 1), ',', '.') AS DOUBLE) END) * 1.2 END AS budget_max_vnd,
        list_filter([CASE WHEN contains(t, 'pool') OR contains(t, 'ho boi') OR contains(t, 'be boi') THEN 'pool' END, CASE WHEN contains(t, 'breakfast') OR contains(t, 'an sang') THEN 'breakfast' END, CASE WHEN contains(t, 'beach') OR contains(t, 'bien') THEN 'beach' END], lambda x: x IS NOT NULL) AS amenities,
        list_filter([CASE WHEN contains(t, 'near beach') OR contains(t, 'gan bien') THEN 'near beach' END, CASE WHEN contains(t, 'near center') OR contains(t, 'trung tam') THEN 'near center' END], lambda x: x IS NOT NULL) AS location_preferences,
        list_filter([CASE WHEN contains(t, 'hotel') OR contains(t, 'khach san') THEN 'hotel' END, CASE WHEN contains(t, 'apartment') OR contains(t, 'can ho') THEN 'apartment' END, CASE WHEN contains(t, 'resort') THEN 'resort' END], lambda x: x IS NOT NULL) AS property_types
    FROM r
), b0 AS (
    SELECT *,
        CASE WHEN budget_min_vnd IS NOT NULL AND budget_max_vnd IS NOT NULL THEN (budget_min_vnd + budget_max_vnd) / 2
             ELSE coalesce(budget_max_vnd, budget_min_vnd) END AS ref
    FROM i
), b AS (
    SELECT *,
        CASE WHEN ref IS NULL THEN 2 WHEN ref < 500000 THEN 0 WHEN ref < 1000000 THEN 1
             WHEN ref < 2000000 THEN 2 WHEN ref < 5000000 THEN 3 ELSE 4 END AS price_class_id,
        CASE WHEN ref IS NULL THEN 0.6 ELSE 1.0 END AS confidence
    FROM b0
), band AS (
    SELECT *,
        ['budget', 'economy', 'mid_range', 'upscale', 'premium_luxury'][price_class_id + 1] AS price_class_label,
        MAP {'budget': CASE WHEN price_class_id = 0 THEN confidence ELSE 0.0 END,
             'economy': CASE WHEN price_class_id = 1 THEN confidence ELSE 0.0 END,
             'mid_range': CASE WHEN price_class_id = 2 THEN confidence ELSE 0.0 END,
             'upscale': CASE WHEN price_class_id = 3 THEN confidence ELSE 0.0 END,
             'premium_luxury': CASE WHEN price_class_id = 4 THEN confidence ELSE 0.0 END} AS probabilities,
        coalesce(budget_min_vnd, [NULL, 500000.0, 1000000.0, 2000000.0, 5000000.0][price_class_id + 1]) AS price_min_vnd,
        coalesce(budget_max_vnd, [500000.0, 1000000.0, 2000000.0, 5000000.0, NULL][price_class_id + 1]) AS price_max_vnd
    FROM b
)
SELECT request_id, price_class_id, price_class_label, probabilities, confidence, price_min_vnd, price_max_vnd FROM band
