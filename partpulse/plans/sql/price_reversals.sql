-- uses: amount_states
SELECT m.id, m.version_no, m.metric, m.manufacturer_id, m.today_vendor_id,
    a.amount AS usual_value, m.amount AS odd_value,
    {100 * (m.amount - a.amount) / a.amount}::DOUBLE AS jump_pct
FROM amount_states m
JOIN amount_states a ON a.id = m.id AND a.metric = m.metric AND a.version_no = m.previous_version
JOIN amount_states z ON z.id = m.id AND z.metric = m.metric AND z.version_no = m.next_version
WHERE a.amount = z.amount AND abs(jump_pct) > 5
