WITH {{activity/cte_bookings}}, slots AS (
    SELECT *, unnest(generate_series(TIMESTAMPTZ '2026-01-01 10:00:00+00',
                                     TIMESTAMPTZ '2026-01-31 10:00:00+00', INTERVAL 24 HOUR)) AS opens
    FROM bookings
)
SELECT room_id, (opens AT TIME ZONE 'UTC')::DATE AS slot_date,
       count(*) FILTER (greatest(lo, opens) < least(hi, opens + INTERVAL 2 HOUR)) AS booking_count,
       booking_count = 0 AS is_free
FROM slots GROUP BY 1, 2
