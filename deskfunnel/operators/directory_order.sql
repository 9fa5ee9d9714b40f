CASE WHEN regexp_full_match(id, '[0-9]{1,18}') THEN id::BIGINT END NULLS LAST, id
