WITH shape AS (SELECT (SELECT max(user_id) FROM listeners) AS nu, (SELECT max(song_id) FROM songs) AS ns), valid AS (SELECT p.* FROM play_counts p, shape WHERE p.user_id BETWEEN 1 AND nu AND p.song_id BETWEEN 1 AND ns AND p.plays IS NOT NULL AND NOT isnan(p.plays) AND p.plays > 0), cells AS (SELECT user_id, song_id, arg_max(plays, report_id) AS plays, count(*) AS n_reports, sum(plays) AS sum_plays FROM valid GROUP BY user_id, song_id), alpha AS (SELECT (nu * ns - (SELECT count(*) FROM cells)) / (SELECT sum(plays) FROM cells) AS alpha FROM shape), weighted AS (SELECT c.user_id, c.song_id, c.plays, alpha * c.plays AS weight FROM cells c, alpha), ordered AS (SELECT *, row_number() OVER (ORDER BY md5('42:' || user_id || ':' || song_id), user_id, song_id) AS pos, count(*) OVER () AS n FROM weighted), split AS (SELECT user_id, song_id, weight, pos <= n - floor(n * 4 / 5) AS is_validation FROM ordered)
SELECT l.user_id, EXISTS (SELECT 1 FROM split v WHERE v.user_id = l.user_id AND v.is_validation) AS has_validation
FROM listeners l
WHERE NOT EXISTS (SELECT 1 FROM split t WHERE t.user_id = l.user_id AND NOT t.is_validation)
