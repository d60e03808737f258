-- Per cached URL: stale when never fetched, fetched 30 or more days before the as-of time, or not 'ok'.
SELECT url,
       (fetched_at IS NULL
        OR fetched_at + INTERVAL 30 DAYS <= TIMESTAMPTZ '2024-01-31 00:00:00+00'
        OR fetch_status IS NULL OR fetch_status <> 'ok') AS is_stale,
       CAST(floor(epoch_us(TIMESTAMPTZ '2024-01-31 00:00:00+00' - fetched_at) / 86400000000.0) AS INTEGER) AS age_days
FROM site_cache
