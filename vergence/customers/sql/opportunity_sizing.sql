WITH buyers AS (
    SELECT client_id, max(day) AS last_order, sum(price) AS spent
    FROM domestic_lines WHERE client_id <> '' GROUP BY ALL
), bookers AS (
    SELECT client_id, count(*) FILTER (status_post = 'done') AS done,
        bool_or(is_latest AND status_post = 'canceled') AS canceled_last
    FROM (
        SELECT *, registered_at = max(registered_at) OVER (PARTITION BY client_id) AS is_latest
        FROM domestic_booked WHERE client_id <> ''
    ) GROUP BY ALL
), sizes (audience, response_rate, clients) AS (
    SELECT 'no_exam', 0.10::DOUBLE, count(*) FROM buyers ANTI JOIN bookers USING (client_id)
    UNION ALL SELECT 'winback', 0.08, count(*) FROM buyers WHERE last_order < '2025-04-12'
    UNION ALL SELECT 'rebook', 0.30, count(*) FROM bookers WHERE canceled_last
), worth AS (
    SELECT coalesce(sum(spent), 0) / nullif(sum(done), 0) AS per_done
    FROM buyers JOIN bookers USING (client_id)
)
SELECT coalesce(audience, 'TOTAL') AS audience, sum(clients)::BIGINT AS clients, response_rate,
    sum(clients * response_rate) AS extra_bookings, any_value(per_done) AS revenue_per_done,
    extra_bookings * revenue_per_done AS extra_revenue
FROM sizes, worth GROUP BY GROUPING SETS ((sizes.audience, response_rate), ())
