-- Header of every order whose status, payment and method exist.
SELECT o.id, o.invoice, o.customer_name, o.customer_phone, o.customer_address, o.order_date,
       s.name AS status, p.name AS payment, m.name AS method, o.total
FROM shop_orders o
JOIN (SELECT DISTINCT id, name FROM lookups WHERE kind = 'status') s ON s.id = o.shipping_id
JOIN (SELECT DISTINCT id, name FROM lookups WHERE kind = 'payment') p ON p.id = o.payment_id
JOIN (SELECT DISTINCT id, name FROM lookups WHERE kind = 'method') m ON m.id = o.method_id
