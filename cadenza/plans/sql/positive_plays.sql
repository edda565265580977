SELECT report_id, user_id, song_id, plays FROM play_counts
WHERE user_id IS NOT NULL AND song_id IS NOT NULL AND plays IS NOT NULL AND NOT isnan(plays) AND plays > 0
