WITH entries AS (${page_entries})
${flat_moves}
