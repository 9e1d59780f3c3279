SELECT seq, evse_id, sampled_at AS started_at, previous_status FROM ordered_samples WHERE is_start
