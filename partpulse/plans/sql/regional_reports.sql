-- The regions and periods that are always reported on.
SELECT unnest(['US', 'EU', 'UA']) AS audience, *
FROM (VALUES
    ('day', 1, 'Current day Leaderboard'),
    ('month', 3, 'Month Through Yesterday Leaderboard'),
    ('year', 5, 'Year Through Yesterday Leaderboard')
) periods (period_name, first_section, title)
