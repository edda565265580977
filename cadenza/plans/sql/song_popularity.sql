WITH shape AS (SELECT (SELECT max(user_id) FROM listeners) AS nu, (SELECT max(song_id) FROM songs) AS ns), valid AS (SELECT p.* FROM play_counts p, shape WHERE p.user_id BETWEEN 1 AND nu AND p.song_id BETWEEN 1 AND ns AND p.plays IS NOT NULL AND NOT isnan(p.plays) AND p.plays > 0), cells AS (SELECT user_id, song_id, arg_max(plays, report_id) AS plays, count(*) AS n_reports, sum(plays) AS sum_plays FROM valid GROUP BY user_id, song_id), per_song AS (SELECT song_id, count(*) AS listeners, sum(plays) AS total_plays FROM cells GROUP BY song_id)
SELECT song_id, listeners, total_plays, listeners / (SELECT count(*) FROM cells) AS share,
       CAST(rank() OVER (ORDER BY listeners DESC) AS INTEGER) AS rank
FROM per_song
