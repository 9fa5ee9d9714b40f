WITH records AS (SELECT * FROM (${exported_users}) WHERE is_sound ${last_arrival})
${upserted_users}
