SELECT team_name, city, date_trunc('month', visit_date)::DATE AS month,
    sum(entries)::BIGINT AS total_entries, sum(f.passing)::BIGINT AS total_passing,
    -- Halves go away from zero, in whole-number arithmetic.
    sign(total_entries) * ((200 * abs(total_entries) + count(entries))
        // nullif(2 * count(entries), 0)) / 100 AS avg_hourly_entries
FROM footfall f LEFT JOIN salons ON pos_code = team_name
GROUP BY 1, 2, 3
