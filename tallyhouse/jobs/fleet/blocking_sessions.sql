WITH {{fleet/cte_lock_pairs}}
SELECT * FROM lock_pairs
