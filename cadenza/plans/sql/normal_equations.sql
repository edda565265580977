WITH shape AS (SELECT (SELECT max(user_id) FROM listeners) AS nu, (SELECT max(song_id) FROM songs) AS ns), valid AS (SELECT p.* FROM play_counts p, shape WHERE p.user_id BETWEEN 1 AND nu AND p.song_id BETWEEN 1 AND ns AND p.plays IS NOT NULL AND NOT isnan(p.plays) AND p.plays > 0), cells AS (SELECT user_id, song_id, arg_max(plays, report_id) AS plays, count(*) AS n_reports, sum(plays) AS sum_plays FROM valid GROUP BY user_id, song_id), alpha AS (SELECT (nu * ns - (SELECT count(*) FROM cells)) / (SELECT sum(plays) FROM cells) AS alpha FROM shape),
w AS (SELECT c.user_id, c.song_id, alpha * c.plays AS r, list_transform(range(40), lambda k: ((s.song_id * (2 * k + 1)) % 101) / 100.0 - 0.5) AS y FROM cells c, alpha, (SELECT c.song_id) s),
ea AS (SELECT user_id, i, j, sum(r * y[i + 1] * y[j + 1]) AS v FROM w, range(40) a(i), range(40) b(j) GROUP BY user_id, i, j),
eb AS (SELECT user_id, i, sum((1 + r) * y[i + 1]) AS v FROM w, range(40) a(i) GROUP BY user_id, i)
SELECT a.user_id, a.a, b.b FROM
  (SELECT user_id, list(v ORDER BY i, j) AS a FROM ea GROUP BY user_id) a
  JOIN (SELECT user_id, list(v ORDER BY i) AS b FROM eb GROUP BY user_id) b USING (user_id)
