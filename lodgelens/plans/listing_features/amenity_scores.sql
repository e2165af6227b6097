WITH l AS (
    SELECT DISTINCT ON (listing_id) * FROM listings
), t AS (
    SELECT *,
        lower(coalesce(room_name, '')) AS rn,
        lower(coalesce(hotel_name, '')) AS hn,
        CASE WHEN isnan(star_rating) OR star_rating = 0 THEN NULL ELSE star_rating END AS stars,
        coalesce(max_persons, 0) AS persons
    FROM l
), f AS (
    SELECT *,
        greatest(0, CASE WHEN regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:basic)([^\p{L}\p{N}_]|$)') THEN 1 ELSE 0 END, CASE WHEN regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:economy)([^\p{L}\p{N}_]|$)') THEN 1 ELSE 0 END, CASE WHEN regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:budget)([^\p{L}\p{N}_]|$)') THEN 1 ELSE 0 END, CASE WHEN regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:standard)([^\p{L}\p{N}_]|$)') THEN 2 ELSE 0 END, CASE WHEN regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:superior)([^\p{L}\p{N}_]|$)') THEN 3 ELSE 0 END, CASE WHEN regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:deluxe)([^\p{L}\p{N}_]|$)') THEN 4 ELSE 0 END, CASE WHEN regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:premium)([^\p{L}\p{N}_]|$)') THEN 5 ELSE 0 END, CASE WHEN regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:executive)([^\p{L}\p{N}_]|$)') THEN 6 ELSE 0 END, CASE WHEN regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:luxury)([^\p{L}\p{N}_]|$)') THEN 7 ELSE 0 END, CASE WHEN regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:suite)([^\p{L}\p{N}_]|$)') THEN 8 ELSE 0 END, CASE WHEN regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:villa)([^\p{L}\p{N}_]|$)') THEN 9 ELSE 0 END, CASE WHEN regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:presidential)([^\p{L}\p{N}_]|$)') THEN 10 ELSE 0 END) AS quality_tier,
        CASE WHEN regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:villa)([^\p{L}\p{N}_]|$)') THEN 'villa' WHEN regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:suite)([^\p{L}\p{N}_]|$)') THEN 'suite' WHEN regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:dormitory|bunk bed|mixed dorm)([^\p{L}\p{N}_]|$)') THEN 'dormitory' WHEN regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:apartment)([^\p{L}\p{N}_]|$)') THEN 'apartment' WHEN regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:studio)([^\p{L}\p{N}_]|$)') THEN 'studio' WHEN regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:bungalow)([^\p{L}\p{N}_]|$)') THEN 'bungalow' WHEN regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:chalet)([^\p{L}\p{N}_]|$)') THEN 'chalet' WHEN regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:family)([^\p{L}\p{N}_]|$)') THEN 'family' WHEN regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:double)([^\p{L}\p{N}_]|$)') THEN 'double' WHEN regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:twin)([^\p{L}\p{N}_]|$)') THEN 'twin' WHEN regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:single)([^\p{L}\p{N}_]|$)') THEN 'single' WHEN regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:bed)([^\p{L}\p{N}_]|$)') THEN 'bed' ELSE 'room' END AS room_type,
        CASE WHEN regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:king)([^\p{L}\p{N}_]|$)') THEN 'king' WHEN regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:queen)([^\p{L}\p{N}_]|$)') THEN 'queen' WHEN regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:double)([^\p{L}\p{N}_]|$)') THEN 'double' WHEN regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:twin)([^\p{L}\p{N}_]|$)') THEN 'twin' WHEN regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:single)([^\p{L}\p{N}_]|$)') THEN 'single' WHEN regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:bunk)([^\p{L}\p{N}_]|$)') THEN 'bunk' WHEN regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:sofa)([^\p{L}\p{N}_]|$)') THEN 'sofa' ELSE 'unknown' END AS bed_type,
        coalesce(CASE WHEN regexp_matches(rn, '(^|[^\p{L}\p{N}_])([0-9]+)[-\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]?bedrooms?([^\p{L}\p{N}_]|$)') THEN TRY_CAST(regexp_extract(rn, '(^|[^\p{L}\p{N}_])([0-9]+)[-\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]?bedrooms?([^\p{L}\p{N}_]|$)', 2) AS INTEGER) END, CASE WHEN regexp_matches(rn, '(^|[^\p{L}\p{N}_])(one)[-\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]?bedrooms?([^\p{L}\p{N}_]|$)') THEN 1 WHEN regexp_matches(rn, '(^|[^\p{L}\p{N}_])(two)[-\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]?bedrooms?([^\p{L}\p{N}_]|$)') THEN 2 WHEN regexp_matches(rn, '(^|[^\p{L}\p{N}_])(three)[-\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]?bedrooms?([^\p{L}\p{N}_]|$)') THEN 3 WHEN regexp_matches(rn, '(^|[^\p{L}\p{N}_])(four)[-\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]?bedrooms?([^\p{L}\p{N}_]|$)') THEN 4 WHEN regexp_matches(rn, '(^|[^\p{L}\p{N}_])(five)[-\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]?bedrooms?([^\p{L}\p{N}_]|$)') THEN 5 WHEN regexp_matches(rn, '(^|[^\p{L}\p{N}_])(six)[-\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]?bedrooms?([^\p{L}\p{N}_]|$)') THEN 6 END, 0) AS bedroom_count,
        regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:view)([^\p{L}\p{N}_]|$)')::INTEGER AS has_view,
        regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:sea view)([^\p{L}\p{N}_]|$)')::INTEGER AS has_sea_view,
        regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:ocean view)([^\p{L}\p{N}_]|$)')::INTEGER AS has_ocean_view,
        regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:city view)([^\p{L}\p{N}_]|$)')::INTEGER AS has_city_view,
        regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:mountain view)([^\p{L}\p{N}_]|$)')::INTEGER AS has_mountain_view,
        regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:garden view)([^\p{L}\p{N}_]|$)')::INTEGER AS has_garden_view,
        regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:bay view|bayfront)([^\p{L}\p{N}_]|$)')::INTEGER AS has_bay_view,
        regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:terrace)([^\p{L}\p{N}_]|$)')::INTEGER AS has_terrace,
        regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:lagoon)([^\p{L}\p{N}_]|$)')::INTEGER AS has_lagoon,
        regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:penthouse)([^\p{L}\p{N}_]|$)')::INTEGER AS has_penthouse,
        regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:royal)([^\p{L}\p{N}_]|$)')::INTEGER AS has_royal,
        regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:presidential)([^\p{L}\p{N}_]|$)')::INTEGER AS has_presidential,
        regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:pool access)([^\p{L}\p{N}_]|$)')::INTEGER AS has_pool_access,
        regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:private beach)([^\p{L}\p{N}_]|$)')::INTEGER AS has_private_beach,
        regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:villa)([^\p{L}\p{N}_]|$)')::INTEGER AS has_villa,
        regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:suite)([^\p{L}\p{N}_]|$)')::INTEGER AS has_suite,
        regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:apartment)([^\p{L}\p{N}_]|$)')::INTEGER AS has_apartment,
        regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:balcony)([^\p{L}\p{N}_]|$)')::INTEGER AS has_balcony_room,
        regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:private pool|pool villa)([^\p{L}\p{N}_]|$)')::INTEGER AS has_private_pool,
        regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:family)([^\p{L}\p{N}_]|$)')::INTEGER AS is_family_room,
        regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:dormitory|bunk bed|mixed dorm)([^\p{L}\p{N}_]|$)')::INTEGER AS is_shared_room,
        regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:beachfront|beach front)([^\p{L}\p{N}_]|$)')::INTEGER AS has_beachfront,
        regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:oceanfront|ocean front)([^\p{L}\p{N}_]|$)')::INTEGER AS has_ocean_front,
        regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:residence|residences)([^\p{L}\p{N}_]|$)')::INTEGER AS has_residence,
        regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:spa inclusive|spa package)([^\p{L}\p{N}_]|$)')::INTEGER AS has_spa_package,
        regexp_matches(rn, '(^|[^\p{L}\p{N}_])(?:all inclusive|all-inclusive)([^\p{L}\p{N}_]|$)')::INTEGER AS has_all_inclusive,
        regexp_matches(hn, '(^|[^\p{L}\p{N}_])(?:resort)([^\p{L}\p{N}_]|$)')::INTEGER AS name_has_resort,
        regexp_matches(hn, '(^|[^\p{L}\p{N}_])(?:villa)([^\p{L}\p{N}_]|$)')::INTEGER AS name_has_villa,
        regexp_matches(hn, '(^|[^\p{L}\p{N}_])(?:spa)([^\p{L}\p{N}_]|$)')::INTEGER AS name_has_spa,
        regexp_matches(hn, '(^|[^\p{L}\p{N}_])(?:luxury)([^\p{L}\p{N}_]|$)')::INTEGER AS name_has_luxury,
        regexp_matches(hn, '(^|[^\p{L}\p{N}_])(?:beach)([^\p{L}\p{N}_]|$)')::INTEGER AS name_has_beach,
        regexp_matches(hn, '(^|[^\p{L}\p{N}_])(?:hotel)([^\p{L}\p{N}_]|$)')::INTEGER AS name_has_hotel,
        regexp_matches(hn, '(^|[^\p{L}\p{N}_])(?:homestay)([^\p{L}\p{N}_]|$)')::INTEGER AS name_has_homestay,
        regexp_matches(hn, '(^|[^\p{L}\p{N}_])(?:hostel)([^\p{L}\p{N}_]|$)')::INTEGER AS name_has_hostel,
        regexp_matches(hn, '(^|[^\p{L}\p{N}_])(?:apartment|apartments)([^\p{L}\p{N}_]|$)')::INTEGER AS name_has_apartment,
        (coalesce(amenity_outdoor_pool, 0) + coalesce(amenity_indoor_pool, 0) + coalesce(amenity_spa, 0) + coalesce(amenity_fitness_center, 0) + coalesce(amenity_restaurant, 0) + coalesce(amenity_bar, 0) + coalesce(amenity_room_service, 0) + coalesce(amenity_concierge, 0) + coalesce(amenity_hot_tub, 0) + coalesce(amenity_sauna, 0) + coalesce(amenity_minibar, 0) + coalesce(amenity_balcony, 0) + coalesce(amenity_garden, 0) + coalesce(amenity_airport_shuttle, 0))::INTEGER AS luxury_amenity_score,
        (coalesce(amenity_spa, 0) + coalesce(amenity_fitness_center, 0) + coalesce(amenity_hot_tub, 0) + coalesce(amenity_sauna, 0))::INTEGER AS wellness_amenity_score,
        (coalesce(amenity_free_parking, 0) + coalesce(amenity_paid_parking, 0))::INTEGER AS parking_amenity_score,
        (coalesce(amenity_family_rooms, 0) + coalesce(amenity_kids_club, 0) + coalesce(amenity_garden, 0))::INTEGER AS family_amenity_score
    FROM t
), g AS (
    SELECT *,
        (bedroom_count >= 2)::INTEGER AS has_multi_bedroom,
        (bedroom_count >= 4)::INTEGER AS has_four_bedroom_plus
    FROM f
), s AS (
    SELECT *,
        (2 * (has_presidential + has_penthouse + has_private_pool + has_four_bedroom_plus)
         + has_villa + has_suite + has_residence + has_private_beach + has_beachfront + has_ocean_front
         + name_has_resort + name_has_villa + name_has_luxury
         + coalesce((stars >= 5)::INTEGER, 0) + (luxury_amenity_score >= 6)::INTEGER)::INTEGER AS luxury_route_score,
        (3 * (has_presidential + has_penthouse + has_four_bedroom_plus)
         + 2 * (has_private_pool + has_private_beach + has_beachfront + has_villa + has_residence)
         + has_suite + has_pool_access + has_ocean_front + name_has_resort + name_has_villa + name_has_luxury
         + coalesce((stars >= 5)::INTEGER, 0) + (persons >= 4)::INTEGER
         + (luxury_amenity_score >= 7)::INTEGER)::INTEGER AS luxury_tail_score
    FROM g
)
SELECT listing_id, luxury_amenity_score, wellness_amenity_score, parking_amenity_score, family_amenity_score FROM s
