WITH asked AS (
    SELECT request_id, destination, price_class_id FROM @extract_destination@ JOIN @budget_price_band@ USING (request_id)
), best AS (
    SELECT request_id, score, tradeoffs FROM @recommend_requests@ WHERE rank = 1
), stays AS (
    SELECT lower(trim(destination)) AS place, count(*) AS stays FROM candidates GROUP BY place
), counts AS (
    SELECT destination, price_class_id, count(*) AS requests, count(*) FILTER (score IS NULL) AS unanswered,
        count(*) FILTER (len(tradeoffs) = 0) AS well_served,
        count(*) FILTER (list_contains(tradeoffs, 'price_fit')) AS lacks_price,
        count(*) FILTER (list_contains(tradeoffs, 'amenity_fit')) AS lacks_amenities,
        count(*) FILTER (list_contains(tradeoffs, 'location_fit')) AS lacks_location,
        count(*) FILTER (list_contains(tradeoffs, 'capacity_fit')) AS lacks_capacity,
        count(*) FILTER (list_contains(tradeoffs, 'source_quality')) AS lacks_quality,
        avg(score) AS mean_best_score
    FROM asked LEFT JOIN best USING (request_id) GROUP BY destination, price_class_id
)
SELECT counts.*, CASE WHEN destination IS NULL THEN (SELECT count(*) FROM candidates) ELSE coalesce(stays, 0) END AS catalogue_stays
FROM counts LEFT JOIN stays ON place = lower(destination)
