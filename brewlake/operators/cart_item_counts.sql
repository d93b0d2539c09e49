-- Cart lines of every user who has a cart.
SELECT c.user_id, count(ci.id) AS lines
FROM (SELECT DISTINCT id, user_id FROM cart) c LEFT JOIN cart_items ci ON ci.cart_id = c.id
GROUP BY c.user_id
