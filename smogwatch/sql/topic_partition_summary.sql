-- Per topic partition: records, offsets, gaps, tombstones, arrival span.
SELECT "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
  max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
  count(*) FILTER (WHERE value IS NULL) AS tombstones,
  min("timestamp") AS first_received, max("timestamp") AS last_received
FROM air_messages GROUP BY "partition"
