bookings AS (
    SELECT DISTINCT log_id, room_id, during.lo AS lo, during.hi AS hi FROM activity_log
    WHERE activity_type = 'booking' AND room_id IS NOT NULL AND during IS NOT NULL
)
