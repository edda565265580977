WITH shape AS (SELECT (SELECT max(user_id) FROM listeners) AS nu, (SELECT max(song_id) FROM songs) AS ns), valid AS (SELECT p.* FROM play_counts p, shape WHERE p.user_id BETWEEN 1 AND nu AND p.song_id BETWEEN 1 AND ns AND p.plays IS NOT NULL AND NOT isnan(p.plays) AND p.plays > 0), cells AS (SELECT user_id, song_id, arg_max(plays, report_id) AS plays, count(*) AS n_reports, sum(plays) AS sum_plays FROM valid GROUP BY user_id, song_id)
SELECT c.user_id, c.song_id,
       coalesce(list_dot_product(u.factors[1:40], list_transform(range(40), lambda k: ((s.song_id * (2 * k + 1)) % 101) / 100.0 - 0.5)), 0.0) AS score
FROM cells c LEFT JOIN user_start_factors u ON u.user_id = c.user_id, (SELECT c.song_id) s
