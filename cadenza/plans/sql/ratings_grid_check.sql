WITH latest AS (SELECT user_id, song_id, arg_max(rating, (rated_at, rating_id)) AS rating, count(*) AS n_rows FROM song_ratings GROUP BY user_id, song_id)
SELECT user_id, (SELECT count(DISTINCT song_id) FROM song_ratings) - count(*) AS missing,
       count(*) FILTER (WHERE n_rows > 1) AS repeated, count(*) FILTER (WHERE rating IS NULL) AS null_ratings
FROM latest GROUP BY user_id
