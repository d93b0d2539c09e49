-- Account and profile fields of every user, one row per profile.
SELECT u.id, u.created_at, u.email, p.id AS profile_id, p.username, p.phone, p.address, p.profile_picture
FROM users u LEFT JOIN profile p ON p.users_id = u.id
