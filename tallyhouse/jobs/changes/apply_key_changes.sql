WITH usable AS (
    FROM product_changes
    WHERE op = 'insert' AND new_id IS NOT NULL OR op = 'delete' AND old_id IS NOT NULL
       OR op = 'update' AND old_id IS NOT NULL AND new_id IS NOT NULL
), effects AS (
    SELECT new_id AS product_id, new_row.*, seq AS last_seq,
           if(op = 'update' AND old_id <> new_id, old_id, NULL) AS moved_from, true AS stays
    FROM usable WHERE op <> 'delete'
    UNION ALL BY NAME
    SELECT old_id AS product_id, seq AS last_seq, false AS stays
    FROM usable WHERE op = 'delete' OR op = 'update' AND old_id <> new_id
    UNION ALL BY NAME
    SELECT product_id, product_name, category, price, stock_quantity, true AS stays FROM products
)
SELECT * EXCLUDE (stays) FROM effects
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY last_seq DESC NULLS LAST) = 1 AND stays
