SELECT l.user_id, s.song_id, coalesce(list_dot_product(u.factors[1:40], list_transform(range(40), lambda k: ((s.song_id * (2 * k + 1)) % 101) / 100.0 - 0.5)), 0.0) AS score
FROM listeners l CROSS JOIN songs s LEFT JOIN user_start_factors u ON u.user_id = l.user_id
