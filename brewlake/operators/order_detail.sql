-- Item groups of every order: equal lines merged, today's price, the smallest image.
SELECT oi.order_id, p.name, coalesce(v.name, '-') AS variant, coalesce(s.name, '-') AS size, oi.qty,
       oi.discount_price, oi.discount_percent, coalesce(p.price, oi.discount_price) AS price,
       coalesce(min(pi.image), '') AS image
FROM order_items oi
JOIN products p ON p.id = oi.product_id
LEFT JOIN (SELECT DISTINCT id, name FROM lookups WHERE kind = 'variant') v ON v.id = oi.variant_id
LEFT JOIN (SELECT DISTINCT id, name FROM lookups WHERE kind = 'size') s ON s.id = oi.size_id
LEFT JOIN product_img pi ON pi.product_id = oi.product_id
GROUP BY ALL
