-- Every order with its lines nested by line id, and its month.
WITH it AS (SELECT order_id, list({'product_id': product_id, 'variant_id': variant_id, 'size_id': size_id, 'qty': qty,
                                    'subtotal': subtotal, 'base_price': base_price, 'discount_price': discount_price,
                                    'discount_percent': discount_percent} ORDER BY id) AS items
            FROM order_items GROUP BY order_id)
SELECT o.id AS order_id, o.users_id, o.order_date, strftime(o.order_date, '%Y-%m') AS month, s.name AS status,
       o.total, o.tax, o.invoice, coalesce(it.items, []) AS items
FROM shop_orders o LEFT JOIN it ON it.order_id = o.id
LEFT JOIN (SELECT DISTINCT id, name FROM lookups WHERE kind = 'status') s ON s.id = o.shipping_id
