WITH shape AS (SELECT (SELECT max(user_id) FROM listeners) AS nu, (SELECT max(song_id) FROM songs) AS ns), valid AS (SELECT p.* FROM play_counts p, shape WHERE p.user_id BETWEEN 1 AND nu AND p.song_id BETWEEN 1 AND ns AND p.plays IS NOT NULL AND NOT isnan(p.plays) AND p.plays > 0), cells AS (SELECT user_id, song_id, arg_max(plays, report_id) AS plays, count(*) AS n_reports, sum(plays) AS sum_plays FROM valid GROUP BY user_id, song_id), alpha AS (SELECT (nu * ns - (SELECT count(*) FROM cells)) / (SELECT sum(plays) FROM cells) AS alpha FROM shape), weighted AS (SELECT c.user_id, c.song_id, c.plays, alpha * c.plays AS weight FROM cells c, alpha), ordered AS (SELECT *, row_number() OVER (ORDER BY md5('42:' || user_id || ':' || song_id), user_id, song_id) AS pos, count(*) OVER () AS n FROM weighted), split AS (SELECT user_id, song_id, weight, pos <= n - floor(n * 4 / 5) AS is_validation FROM ordered),
users AS (SELECT l.user_id, coalesce(u.factors[1:40], list_transform(range(40), lambda k: 0.0)) AS x
          FROM range(1, (SELECT nu FROM shape) + 1) l(user_id) LEFT JOIN user_start_factors u ON u.user_id = l.user_id),
songs AS (SELECT s.song_id, list_transform(range(40), lambda k: ((s.song_id * (2 * k + 1)) % 101) / 100.0 - 0.5) AS y FROM range(1, (SELECT ns FROM shape) + 1) s(song_id)),
pairs AS (SELECT u.user_id, s.song_id, list_dot_product(x, y) AS d FROM users u CROSS JOIN songs s),
terms AS (SELECT p.d, CASE WHEN sp.is_validation = false THEN sp.weight ELSE 0.0 END AS r,
                 CASE WHEN sp.is_validation = false THEN 1.0 ELSE 0.0 END AS pref
          FROM pairs p LEFT JOIN split sp ON sp.user_id = p.user_id AND sp.song_id = p.song_id)
SELECT (SELECT sum((1 + r) * power(pref - d, 2)) FROM terms)
     + 0.8 * ((SELECT sum(list_dot_product(x, x)) FROM users) + (SELECT sum(list_dot_product(y, y)) FROM songs)) AS objective
