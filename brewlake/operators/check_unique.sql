-- Key values held by more than one row.
SELECT 'lookups' AS "table", 'id' AS "column", kind || ':' || id AS value, count(*) AS rows FROM lookups WHERE id IS NOT NULL GROUP BY kind, id HAVING count(*) > 1
UNION ALL SELECT 'promotions', 'id', kind || ':' || id, count(*) FROM promotions WHERE id IS NOT NULL GROUP BY kind, id HAVING count(*) > 1
UNION ALL SELECT 'product_links', 'id', kind || ':' || id, count(*) FROM product_links WHERE id IS NOT NULL GROUP BY kind, id HAVING count(*) > 1
UNION ALL SELECT 'products', 'id', id::VARCHAR, count(*) FROM products WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'product_img', 'id', id::VARCHAR, count(*) FROM product_img WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'users', 'id', id::VARCHAR, count(*) FROM users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'profile', 'id', id::VARCHAR, count(*) FROM profile WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'cart', 'id', id::VARCHAR, count(*) FROM cart WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'cart_items', 'id', id::VARCHAR, count(*) FROM cart_items WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'shop_orders', 'id', id::VARCHAR, count(*) FROM shop_orders WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'order_items', 'id', id::VARCHAR, count(*) FROM order_items WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'users', 'email', email, count(*) FROM users WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
