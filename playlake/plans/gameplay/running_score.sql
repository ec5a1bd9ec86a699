SELECT player_id, event_time, rings_collected, current_score, running_score FROM scored_lake
