WITH shape AS (SELECT (SELECT max(user_id) FROM listeners) AS nu, (SELECT max(song_id) FROM songs) AS ns), valid AS (SELECT p.* FROM play_counts p, shape WHERE p.user_id BETWEEN 1 AND nu AND p.song_id BETWEEN 1 AND ns AND p.plays IS NOT NULL AND NOT isnan(p.plays) AND p.plays > 0), cells AS (SELECT user_id, song_id, arg_max(plays, report_id) AS plays, count(*) AS n_reports, sum(plays) AS sum_plays FROM valid GROUP BY user_id, song_id)
SELECT nu AS n_users, ns AS n_songs, nu * ns AS total_cells, (SELECT count(*) FROM cells) AS nonzero,
       nu * ns - (SELECT count(*) FROM cells) AS zeros, (SELECT sum(plays) FROM cells) AS total_plays,
       (SELECT count(*) FROM valid) AS raw_nonzero, (SELECT sum(plays) FROM valid) AS raw_total_plays
FROM shape
