-- uses: current_increases
SELECT * EXCLUDE (lookback_hours, baseline_version) FROM current_increases WHERE lookback_hours = 24
