SELECT * FROM ({{_tick_bars}}) b
WHERE b.window_end <= (SELECT max(event_timestamp) FROM ({{_valid_ticks}}) v WHERE reason IS NULL) - INTERVAL 10 SECOND
