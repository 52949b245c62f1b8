SELECT product_id, review.author AS author,
       bool_or(review.rating IS NOT DISTINCT FROM 5) AS nested_match
FROM (SELECT product_id, unnest(reviews) AS review FROM products
      WHERE list_contains([r.rating FOR r IN reviews], 5))
WHERE review.author IS NOT NULL GROUP BY ALL
