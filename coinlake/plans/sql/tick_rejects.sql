SELECT msg_id, reason, value FROM ({{_valid_ticks}}) WHERE reason IS NOT NULL
