-- The contact-centre ranges. Each excludes its end.
SELECT range_name, since::TIMESTAMPTZ AS since, until::TIMESTAMPTZ AS until
FROM (VALUES
    ('last_hour', '2026-03-17 17:00:00+00', '2026-03-17 18:00:00+00'),
    ('day', '2026-03-17 04:00:00+00', '2026-03-17 18:00:00+00'),
    ('last_30_days', '2026-02-15 04:00:00+00', '2026-03-17 18:00:00+00'),
    ('month', '2026-03-01 04:00:00+00', '2026-03-17 04:00:00+00'),
    ('year', '2026-01-01 04:00:00+00', '2026-03-17 04:00:00+00'),
    ('custom_months', '2025-11-01 04:00:00+00', '2026-02-01 04:00:00+00')
) ranges (range_name, since, until)
