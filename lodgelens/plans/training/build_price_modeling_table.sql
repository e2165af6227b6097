SELECT p.listing_id, l.hotel_id, p.price_vnd,
    coalesce(l.city, 'Unknown') AS city, coalesce(l.source_city, 'Unknown') AS source_city,
    coalesce(l.property_type, 'Unknown') AS property_type,
    i.district_clean, i.star_rating_clean, i.star_unknown,
    q.quality_tier, rt.room_type, bt.bed_type, bc.bedroom_count,
    lr.luxury_route_score, lt.luxury_tail_score, sp.is_suspicious_price,
    p.price_class_id, rl.routing_segment
FROM @price_class@ p
JOIN (SELECT DISTINCT ON (listing_id) listing_id, hotel_id, city, source_city, property_type FROM listings) l
    USING (listing_id)
JOIN @ingest_listings@ i USING (listing_id)
JOIN @room_quality_tier@ q USING (listing_id)
JOIN @room_type@ rt USING (listing_id)
JOIN @bed_type@ bt USING (listing_id)
JOIN @bedroom_count@ bc USING (listing_id)
JOIN @luxury_route_score@ lr USING (listing_id)
JOIN @luxury_tail_score@ lt USING (listing_id)
JOIN @suspicious_price_flag@ sp USING (listing_id)
JOIN @routing_labels@ rl USING (listing_id)
