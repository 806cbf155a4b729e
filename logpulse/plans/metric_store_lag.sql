-- Seconds from a window's end to its first and last write.
SELECT metric, window_end AS timestamp,
       (epoch_us(MIN(write_time)) - epoch_us(window_end)) / 1000000 AS lag_s,
       (epoch_us(MAX(write_time)) - epoch_us(window_end)) / 1000000 AS settled_s,
       COUNT(write_time) AS writes, COUNT(*) - COUNT(write_time) AS failures
FROM window_commits GROUP BY metric, window_end
