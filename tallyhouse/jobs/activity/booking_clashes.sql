WITH {{activity/cte_bookings}}
SELECT a.log_id AS first_id, b.log_id AS second_id, room_id,
       greatest(a.lo, b.lo) AS overlap_start, least(a.hi, b.hi) AS overlap_end
FROM bookings a JOIN bookings b USING (room_id)
WHERE a.log_id < b.log_id AND coalesce(overlap_start < overlap_end, true)
