WITH {{keyvalue/cte_boards}}
SELECT * FROM boards
