-- Orders, stored revenue and fees per month, payment type and fulfilment method.
WITH m AS (SELECT DISTINCT id, name, additional_price FROM lookups WHERE kind = 'method'),
     p AS (SELECT DISTINCT id, name FROM lookups WHERE kind = 'payment')
SELECT strftime(o.order_date, '%Y-%m') AS month, o.payment_id, o.method_id, p.name AS payment, m.name AS method,
       count(*) AS orders, sum(coalesce(o.total, 0))::DECIMAL(20,2) AS revenue,
       sum(coalesce(m.additional_price, 0))::DECIMAL(20,2) AS fees
FROM shop_orders o LEFT JOIN m ON m.id = o.method_id LEFT JOIN p ON p.id = o.payment_id
WHERE o.order_date IS NOT NULL
GROUP BY ALL
