WITH results AS (
    SELECT *, lower(trim(search_query, ' ')) AS query FROM search_queries
    WHERE query <> '' AND NOT contains(query, 'acme')
), tracked AS (
    SELECT query, (row_number() OVER (ORDER BY sum(clicks) DESC, query))::INT AS query_rank
    FROM results GROUP BY query QUALIFY query_rank <= 100
), monthly AS (
    SELECT query_rank, query, date_trunc('month', search_date)::DATE AS month,
        sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions,
        sum(clicks) / nullif(sum(impressions), 0) AS ctr,
        sum(avg_position * impressions) FILTER (NOT isnan(avg_position))
            / nullif(sum(impressions) FILTER (NOT isnan(avg_position)), 0) AS position
    FROM results JOIN tracked USING (query) GROUP BY 1, 2, 3
)
SELECT *, (
    SELECT arg_max(b.position, b.month) FROM monthly b WHERE b.query = m.query AND b.month < m.month
) - m.position AS places_gained
FROM monthly m
