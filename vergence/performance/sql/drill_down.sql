SELECT grain, date_trunc(grain, day)::DATE AS period_start, level, scope,
    sum(booking)::BIGINT AS bookings, sum(is_done)::BIGINT AS done,
    done / nullif(bookings, 0) AS done_rate, count(DISTINCT order_number) AS orders,
    sum(amount)::DECIMAL(18, 2) AS revenue, sum(pair_amount) / nullif(sum(pair), 0) AS aov
FROM activity JOIN scopes USING (pos),
    unnest(['year', 'quarter', 'month', 'week', 'day']) AS grains (grain)
WHERE day >= '2023-01-01'
GROUP BY 1, 2, 3, 4
