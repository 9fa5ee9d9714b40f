SELECT user_id, talk_seconds, talk_seconds // 60 AS talk_minutes FROM (${group_by_agent})
