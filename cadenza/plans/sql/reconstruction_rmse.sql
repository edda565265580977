WITH latest AS (SELECT user_id, song_id, arg_max(rating, (rated_at, rating_id)) AS rating, count(*) AS n_rows FROM song_ratings GROUP BY user_id, song_id),
pu AS (SELECT DISTINCT user_id FROM song_ratings), ps AS (SELECT DISTINCT song_id FROM song_ratings),
grid AS (SELECT pu.user_id, ps.song_id FROM pu CROSS JOIN ps),
scored AS (SELECT g.user_id, coalesce(l.rating, 0.0) AS r,
                  coalesce(list_dot_product(u.factors[1:10], list_transform(range(10), lambda k: ((g.song_id * (2 * k + 1)) % 101) / 100.0 - 0.5)), 0.0) AS d
           FROM grid g LEFT JOIN latest l ON l.user_id = g.user_id AND l.song_id = g.song_id
           LEFT JOIN user_start_factors u ON u.user_id = g.user_id)
SELECT sum(power(r - d, 2)) AS sse, sqrt(sum(power(r - d, 2)) / ((SELECT count(*) FROM pu) * (SELECT count(*) FROM ps))) AS rmse,
       (SELECT count(*) FROM pu) * sqrt(sum(power(r - d, 2)) / ((SELECT count(*) FROM pu) * (SELECT count(*) FROM ps))) AS rmse_scaled
FROM scored
