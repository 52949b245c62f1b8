resulting_users AS (
    SELECT user_id, new_row.*, seq AS last_seq FROM replayed
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq DESC NULLS LAST) = 1
        AND op <> 'delete'
)
