WITH links AS (
    SELECT DISTINCT user_id AS fan, followed_id AS star
    FROM activity_log WHERE activity_type = 'follow' AND user_id <> followed_id
)
SELECT user_id,
       (SELECT count(*) FROM links WHERE star = user_id) AS follower_count,
       (SELECT count(*) FROM links WHERE fan = user_id) AS following_count,
       (SELECT count(*) FROM links a JOIN links b ON a.fan = b.star AND a.star = b.fan
        WHERE a.fan = user_id) AS mutual_count
FROM app_users
