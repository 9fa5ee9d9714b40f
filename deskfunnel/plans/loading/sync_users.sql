WITH records AS (SELECT * FROM (${page_users}) WHERE is_sound AND NOT banned ${last_arrival})
${upserted_users}
