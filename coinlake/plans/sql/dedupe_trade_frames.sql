SELECT arg_min(frame_id, (received_at, frame_id)) AS frame_id, min(received_at)::TIMESTAMP AS received_at, value,
       count(*) AS copies
FROM trade_frames GROUP BY value
