-- Non-NULL references that point to no parent row.
WITH lk AS (SELECT DISTINCT kind, id FROM lookups), pr AS (SELECT DISTINCT kind, id FROM promotions)
SELECT 'profile' AS "table", NULL::VARCHAR AS kind, id, 'users_id' AS "column", users_id AS value FROM profile WHERE users_id IS NOT NULL AND users_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
UNION ALL SELECT 'cart', NULL, id, 'user_id', user_id FROM cart WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
UNION ALL SELECT 'shop_orders', NULL, id, 'users_id', users_id FROM shop_orders WHERE users_id IS NOT NULL AND users_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
UNION ALL SELECT 'product_img', NULL, id, 'product_id', product_id FROM product_img WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL)
UNION ALL SELECT 'product_links', kind, id, 'product_id', product_id FROM product_links WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL)
UNION ALL SELECT 'cart_items', NULL, id, 'product_id', product_id FROM cart_items WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL)
UNION ALL SELECT 'order_items', NULL, id, 'product_id', product_id FROM order_items WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL)
UNION ALL SELECT 'products', NULL, id, 'category_id', category_id FROM products WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT id FROM lk WHERE kind = 'category')
UNION ALL SELECT 'cart_items', NULL, id, 'cart_id', cart_id FROM cart_items WHERE cart_id IS NOT NULL AND cart_id NOT IN (SELECT id FROM cart WHERE id IS NOT NULL)
UNION ALL SELECT 'order_items', NULL, id, 'order_id', order_id FROM order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM shop_orders WHERE id IS NOT NULL)
UNION ALL SELECT 'cart_items', NULL, id, 'variant_id', variant_id FROM cart_items WHERE variant_id IS NOT NULL AND variant_id NOT IN (SELECT id FROM lk WHERE kind = 'variant')
UNION ALL SELECT 'cart_items', NULL, id, 'size_id', size_id FROM cart_items WHERE size_id IS NOT NULL AND size_id NOT IN (SELECT id FROM lk WHERE kind = 'size')
UNION ALL SELECT 'order_items', NULL, id, 'variant_id', variant_id FROM order_items WHERE variant_id IS NOT NULL AND variant_id NOT IN (SELECT id FROM lk WHERE kind = 'variant')
UNION ALL SELECT 'order_items', NULL, id, 'size_id', size_id FROM order_items WHERE size_id IS NOT NULL AND size_id NOT IN (SELECT id FROM lk WHERE kind = 'size')
UNION ALL SELECT 'shop_orders', NULL, id, 'payment_id', payment_id FROM shop_orders WHERE payment_id IS NOT NULL AND payment_id NOT IN (SELECT id FROM lk WHERE kind = 'payment')
UNION ALL SELECT 'shop_orders', NULL, id, 'shipping_id', shipping_id FROM shop_orders WHERE shipping_id IS NOT NULL AND shipping_id NOT IN (SELECT id FROM lk WHERE kind = 'status')
UNION ALL SELECT 'shop_orders', NULL, id, 'method_id', method_id FROM shop_orders WHERE method_id IS NOT NULL AND method_id NOT IN (SELECT id FROM lk WHERE kind = 'method')
UNION ALL SELECT 'product_links', l.kind, l.id, 'ref_id', l.ref_id FROM product_links l
  WHERE l.kind IN ('variant', 'size', 'method') AND l.ref_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lk WHERE lk.kind = l.kind AND lk.id = l.ref_id)
UNION ALL SELECT 'product_links', l.kind, l.id, 'ref_id', l.ref_id FROM product_links l
  WHERE l.kind IN ('discount', 'promo') AND l.ref_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM pr WHERE pr.kind = l.kind AND pr.id = l.ref_id)
