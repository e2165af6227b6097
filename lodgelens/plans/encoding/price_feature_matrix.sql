WITH l AS (
    SELECT DISTINCT ON (listing_id) * FROM listings
), s AS (
    SELECT listing_id, split FROM regression_scores
), measures AS (
    SELECT listing_id, split, q.* EXCLUDE (listing_id), b.* EXCLUDE (listing_id), a.* EXCLUDE (listing_id),
        r.* EXCLUDE (listing_id), h.* EXCLUDE (listing_id),
        CASE WHEN isnan(l.star_rating) OR l.star_rating = 0 THEN NULL ELSE l.star_rating END AS star_rating_clean,
        coalesce((l.star_rating = 0)::INTEGER, 0) AS star_unknown,
        l.room_index, l.max_persons, l.num_rate_options, l.review_score, l.latitude,
        l.longitude, l.review_count, l.num_room_types, l.desc_word_count, l.amenities_count,
        l.amenity_density, l.popularity_proxy, l.review_to_star
    FROM l JOIN s USING (listing_id) JOIN @room_quality_tier@ q USING (listing_id) JOIN @bedroom_count@ b USING (listing_id)
    JOIN @amenity_scores@ a USING (listing_id) JOIN @room_keyword_flags@ r USING (listing_id) JOIN @hotel_name_flags@ h USING (listing_id)
), numbers AS (
    SELECT listing_id, split, feature, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
    FROM (SELECT listing_id, split, COLUMNS(* EXCLUDE (listing_id, split))::DOUBLE FROM measures)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (listing_id, split))))
), medians AS (
    SELECT feature, quantile_cont(value, 0.5) AS median FROM numbers WHERE split = 'train' GROUP BY feature
), filled AS (
    SELECT listing_id, split, feature, coalesce(value, median) AS value FROM numbers LEFT JOIN medians USING (feature)
), spreads AS (
    SELECT feature, stddev_pop(value) AS spread FROM filled WHERE split = 'train' GROUP BY feature
), flags AS (
    UNPIVOT (SELECT listing_id, breakfast_included, has_breakfast_option, COLUMNS('^amenity_') FROM (SELECT * EXCLUDE (amenity_density) FROM l))
    ON COLUMNS(* EXCLUDE (listing_id)) INTO NAME feature VALUE value
), categories AS (
    UNPIVOT (
        SELECT listing_id, split, coalesce(source_city, 'Unknown') AS source_city, coalesce(city, 'Unknown') AS city,
            CASE WHEN trim(district, ' ') IS NULL OR trim(district, ' ') IN ('-1', '-1.0', '') THEN 'Unknown' ELSE trim(district, ' ') END AS district_clean,
            coalesce(region, 'Unknown') AS region, coalesce(property_type, 'Unknown') AS property_type,
            coalesce(property_type_id, 'Unknown') AS property_type_id, coalesce(dest_ufi, 'Unknown') AS dest_ufi,
            coalesce(local_currency, 'Unknown') AS local_currency, coalesce(score_tier, 'Unknown') AS score_tier, room_type, bed_type
        FROM l JOIN s USING (listing_id) JOIN @room_type@ rt USING (listing_id) JOIN @bed_type@ bt USING (listing_id))
    ON COLUMNS(* EXCLUDE (listing_id, split)) INTO NAME name VALUE value
), words AS (
    SELECT listing_id, split, 'room_name' AS name, 3 AS least, 200 AS most, lower(coalesce(room_name, '')) AS text FROM l JOIN s USING (listing_id)
    UNION ALL
    SELECT listing_id, split, 'description', 10, 300, lower(coalesce(description, '')) FROM l JOIN s USING (listing_id)
), tokens AS (
    SELECT * EXCLUDE (text), regexp_extract_all(text, '[\p{L}\p{N}_]{2,}') AS tok FROM words
), terms AS (
    SELECT * EXCLUDE (tok), unnest(tok || list_transform(range(1, len(tok)), lambda i: tok[i] || ' ' || tok[i + 1])) AS term FROM tokens
), counts AS (
    SELECT listing_id, split, name, least, most, term, count(*) AS tf FROM terms GROUP BY ALL
), vocabulary AS (
    SELECT name, term, ln((1 + (SELECT count(*) FROM s JOIN l USING (listing_id) WHERE split = 'train')) / (1 + count(*))) + 1 AS idf
    FROM counts WHERE split = 'train' GROUP BY name, least, most, term HAVING count(*) >= least
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY sum(tf) DESC, term) <= most
), weights AS (
    SELECT listing_id, name || ':' || term AS feature, tf * idf / sqrt(sum(tf * idf * tf * idf) OVER (PARTITION BY listing_id, name)) AS value
    FROM counts JOIN vocabulary USING (name, term)
)
SELECT listing_id, feature, CASE WHEN spread = 0 OR spread IS NULL THEN value ELSE value / spread END AS value
FROM filled JOIN spreads USING (feature) WHERE value <> 0
UNION ALL
SELECT f.listing_id, feature, value::DOUBLE FROM flags f JOIN s USING (listing_id)
WHERE value <> 0 AND feature NOT IN (SELECT column_name FROM @detect_binary_columns@ WHERE NOT is_binary)
UNION ALL
SELECT listing_id, name || '=' || value, 1.0 FROM categories
WHERE (name, value) IN (SELECT (name, value) FROM categories WHERE split = 'train')
UNION ALL
SELECT listing_id, feature, value FROM weights
