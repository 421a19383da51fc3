-- Final result of the streamed deduplication: one row per incident version.
SELECT DISTINCT * FROM incidents
