-- The first and last offset that the lake writer has committed in each partition.
SELECT log_partition, min(next_offset) AS first_committed, max(next_offset) AS last_committed
FROM consumer_offsets
WHERE consumer_name = 'lake_writer' AND committed_at IS NOT NULL
GROUP BY log_partition
