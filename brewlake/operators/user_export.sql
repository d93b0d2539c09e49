-- Every user with the fields of their lowest-id profile, without the password.
WITH fp AS (SELECT users_id, arg_min_null(username, id) AS username, arg_min_null(phone, id) AS phone,
                   arg_min_null(address, id) AS address, arg_min_null(profile_picture, id) AS profile_picture
            FROM profile WHERE users_id IS NOT NULL GROUP BY users_id)
SELECT u.id, u.email, u.role, fp.username, fp.phone, fp.address, fp.profile_picture
FROM users u LEFT JOIN fp ON fp.users_id = u.id
