WITH shape AS (SELECT (SELECT max(user_id) FROM listeners) AS nu, (SELECT max(song_id) FROM songs) AS ns), valid AS (SELECT p.* FROM play_counts p, shape WHERE p.user_id BETWEEN 1 AND nu AND p.song_id BETWEEN 1 AND ns AND p.plays IS NOT NULL AND NOT isnan(p.plays) AND p.plays > 0)
SELECT user_id, song_id, count(*) AS n_reports, arg_max(plays, report_id) AS latest_plays, sum(plays) AS sum_plays,
       min(plays) AS min_plays, max(plays) AS max_plays
FROM valid GROUP BY user_id, song_id HAVING count(*) >= 2
