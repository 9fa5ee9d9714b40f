QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY arrived_at DESC, source_id DESC, entry_no DESC) = 1
