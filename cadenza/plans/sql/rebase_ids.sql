WITH shape AS (SELECT (SELECT max(user_id) FROM listeners) AS nu, (SELECT max(song_id) FROM songs) AS ns)
SELECT report_id, user_id - 1 AS user_pos, song_id - 1 AS song_pos, plays,
       (user_id - 1 >= 0 AND user_id - 1 < nu AND song_id - 1 >= 0 AND song_id - 1 < ns) AS in_range
FROM play_counts, shape WHERE user_id IS NOT NULL AND song_id IS NOT NULL
