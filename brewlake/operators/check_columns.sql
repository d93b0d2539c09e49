-- Rows that break a declared NOT NULL or VARCHAR length rule.
SELECT 'users' AS "table", NULL::VARCHAR AS kind, id, 'email' AS "column", 'not_null' AS rule FROM users WHERE email IS NULL
UNION ALL SELECT 'products', NULL, id, 'is_favorite', 'not_null' FROM products WHERE is_favorite IS NULL
UNION ALL SELECT 'cart', NULL, id, 'user_id', 'not_null' FROM cart WHERE user_id IS NULL
UNION ALL SELECT 'cart_items', NULL, id, 'cart_id', 'not_null' FROM cart_items WHERE cart_id IS NULL
UNION ALL SELECT 'cart_items', NULL, id, 'product_id', 'not_null' FROM cart_items WHERE product_id IS NULL
UNION ALL SELECT 'cart_items', NULL, id, 'qty', 'not_null' FROM cart_items WHERE qty IS NULL
UNION ALL SELECT 'product_links', kind, id, 'product_id', 'not_null' FROM product_links WHERE kind = 'method' AND product_id IS NULL
UNION ALL SELECT 'product_links', kind, id, 'ref_id', 'not_null' FROM product_links WHERE kind = 'method' AND ref_id IS NULL
UNION ALL SELECT 'product_links', kind, id, 'price', 'not_null' FROM product_links WHERE kind = 'size' AND price IS NULL
UNION ALL SELECT 'users', NULL, id, 'email', 'too_long' FROM users WHERE length(email) > 100
UNION ALL SELECT 'profile', NULL, id, 'username', 'too_long' FROM profile WHERE length(username) > 100
UNION ALL SELECT 'profile', NULL, id, 'phone', 'too_long' FROM profile WHERE length(phone) > 20
UNION ALL SELECT 'profile', NULL, id, 'address', 'too_long' FROM profile WHERE length(address) > 100
UNION ALL SELECT 'products', NULL, id, 'name', 'too_long' FROM products WHERE length(name) > 100
UNION ALL SELECT 'promotions', kind, id, 'name', 'too_long' FROM promotions WHERE length(name) > 100
UNION ALL SELECT 'lookups', kind, id, 'name', 'too_long' FROM lookups WHERE length(name) > CASE WHEN kind = 'size' THEN 50 ELSE 100 END
UNION ALL SELECT 'lookups', kind, id, 'img', 'too_long' FROM lookups WHERE length(img) > 150
UNION ALL SELECT 'shop_orders', NULL, id, 'customer_name', 'too_long' FROM shop_orders WHERE length(customer_name) > 150
UNION ALL SELECT 'shop_orders', NULL, id, 'customer_phone', 'too_long' FROM shop_orders WHERE length(customer_phone) > 20
