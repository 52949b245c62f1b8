SELECT search_id, user_id,
       2 * 6371.0088 * asin(least(1, sqrt(
           pow(sin(radians(home.lat - centre.lat) / 2), 2)
           + cos(radians(home.lat)) * cos(radians(centre.lat))
             * pow(sin(radians(home.lon - centre.lon) / 2), 2)))) AS distance_km
FROM (FROM saved_searches WHERE kind = 'radius' AND isfinite(radius_km)
                            AND abs(centre.lon) <= 180 AND abs(centre.lat) <= 90),
     (FROM app_users WHERE abs(home.lon) <= 180 AND abs(home.lat) <= 90)
WHERE distance_km <= radius_km
