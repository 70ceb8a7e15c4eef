SELECT id, value, record_timestamp FROM monitored_values
UNION ALL
VALUES (1, 1, NULL), (2, 101, NULL)
