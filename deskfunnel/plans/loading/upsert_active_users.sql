WITH records AS (SELECT * FROM (${exported_users}) WHERE is_sound AND NOT banned ${last_arrival})
${upserted_users}
