WITH f AS (
  SELECT frame_id, received_at::TIMESTAMP AS received_at, value,
         lag(received_at::TIMESTAMP) OVER (PARTITION BY value ORDER BY received_at, frame_id) AS prev
  FROM trade_frames
)
SELECT frame_id, received_at, value FROM f
WHERE prev IS NULL OR epoch_us(received_at) - epoch_us(prev) > 3600000000
