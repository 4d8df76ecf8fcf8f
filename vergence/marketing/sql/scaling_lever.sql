WITH made AS (
    FROM domestic_booked WHERE registered_on >= '2023-01-01'
), counts AS (
    SELECT nullif(count(*) FILTER (year(registered_on) = 2023), 0) AS first_bookings,
        nullif(count(*) FILTER (year(registered_on) = 2025), 0) AS base_bookings,
        count(*) FILTER (year(registered_on) = 2025 AND status_post = 'done') AS base_done
    FROM made
), earnings AS (
    SELECT coalesce(sum(price) FILTER (year(day) = 2023), 0) AS first_revenue,
        coalesce(sum(price) FILTER (year(day) = 2025), 0) AS base_revenue
    FROM domestic_lines SEMI JOIN made USING (client_id) WHERE client_id <> ''
), base AS (
    SELECT *, base_revenue / base_bookings / nullif(first_revenue / first_bookings, 0) AS multiple,
        (SELECT coalesce(sum(cost), 0)::DOUBLE FROM ads
            WHERE report = 'campaign' AND year(report_date) = 2025) AS spend
    FROM counts, earnings
)
SELECT budget_pct, cpa_pct, sqrt(if(multiple >= 0, multiple, NULL)) - 1 AS cagr,
    base_revenue / base_bookings * (1 + cagr) AS projected_revenue,
    projected_revenue * base_done / base_bookings AS breakeven_cpa,
    spend * budget_pct / 100 AS budget, spend / base_bookings * cpa_pct / 100 AS cpa,
    budget / nullif(cpa, 0) AS bookings, breakeven_cpa - cpa AS headroom,
    bookings * (projected_revenue - cpa) AS total_margin
FROM base, unnest([100, 150, 200]) AS budgets (budget_pct),
    unnest([100, 125, 150]) AS prices (cpa_pct)
