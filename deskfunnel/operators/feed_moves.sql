WITH entries AS (${feed_entries})
${flat_moves}
