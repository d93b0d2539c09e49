-- Cart lines with names, undiscounted unit price, the lowest-id image and subtotal.
WITH sp AS (SELECT product_id, ref_id AS size_id, arg_min_null(price, id) AS price FROM product_links WHERE kind = 'size' GROUP BY ALL),
     fi AS (SELECT product_id, arg_min_null(image, id) AS image FROM product_img GROUP BY product_id)
SELECT ci.id AS cart_item_id, c.user_id, ci.product_id, p.name AS product_name,
       coalesce(v.name, '') AS variant, coalesce(s.name, '') AS size,
       coalesce(sp.price, p.price) AS price, ci.qty, fi.image,
       (coalesce(sp.price, p.price) * ci.qty)::DECIMAL(21,2) AS subtotal
FROM cart_items ci
JOIN (SELECT DISTINCT id, user_id FROM cart) c ON c.id = ci.cart_id
JOIN products p ON p.id = ci.product_id
LEFT JOIN (SELECT DISTINCT id, name FROM lookups WHERE kind = 'variant') v ON v.id = ci.variant_id
LEFT JOIN (SELECT DISTINCT id, name FROM lookups WHERE kind = 'size') s ON s.id = ci.size_id
LEFT JOIN sp ON sp.product_id = ci.product_id AND sp.size_id = ci.size_id
LEFT JOIN fi ON fi.product_id = ci.product_id
