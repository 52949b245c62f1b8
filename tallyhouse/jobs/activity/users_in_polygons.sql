WITH edges AS (
    SELECT search_id, unnest(corners) AS a, unnest(list_append(corners[2:], corners[1])) AS b
    FROM saved_searches
    WHERE kind = 'polygon' AND len(corners) >= 3
      AND len([c FOR c IN corners IF isfinite(c.lon) AND isfinite(c.lat)]) = len(corners)
)
SELECT search_id, user_id
FROM edges JOIN app_users ON (a.lat > home.lat) <> (b.lat > home.lat)
WHERE isfinite(home.lon)
  AND ((b.lon - a.lon) * (home.lat - a.lat) - (home.lon - a.lon) * (b.lat - a.lat))
      * sign(b.lat - a.lat) > 0
GROUP BY ALL HAVING count(*) % 2 = 1
