WITH d AS (SELECT column_name, column_type FROM (DESCRIBE listings)), r AS (
    SELECT column_name,
        CASE
            WHEN column_name = 'price_vnd' THEN 'target'
            WHEN column_name = 'hotel_id' THEN 'group'
            WHEN column_name = 'listing_id' THEN 'key'
            WHEN column_name IN ('price_usd', 'cheapest_room_usd', 'most_expensive_usd', 'cheapest_room_vnd',
                                 'price_range_usd', 'price_to_star', 'value_index', 'price_category') THEN 'leakage'
            WHEN column_name IN ('block_id', 'source_url', 'hotel_name', 'street_address') THEN 'identity'
            WHEN column_name IN ('checkin', 'checkout', 'country', 'country_code', 'best_rating', 'is_genius',
                                 'price_data_available', 'no_smoking', 'pets_allowed', 'free_cancellation') THEN 'constant'
            WHEN column_name IN ('score_staff', 'score_facilities', 'score_cleanliness', 'score_comfort',
                                 'score_location', 'score_wifi', 'score_value', 'child_free_age') THEN 'missing'
            WHEN column_name IN ('property_type_label', 'room_names_sample', 'crawled_at', 'ingested_at') THEN 'unused'
            WHEN column_name IN ('room_name', 'description') THEN 'text'
            WHEN column_name IN ('breakfast_included', 'has_breakfast_option') OR column_name LIKE 'amenity\_%' ESCAPE '\' THEN 'binary'
            WHEN column_type = 'VARCHAR' THEN 'categorical'
            ELSE 'numeric'
        END AS role
    FROM d
)
SELECT column_name, role, role IN ('leakage', 'identity', 'constant', 'missing', 'unused') AS dropped FROM r
