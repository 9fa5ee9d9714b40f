WITH entries AS (${feed_entries})
${judged_entries}
