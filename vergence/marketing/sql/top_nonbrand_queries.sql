WITH totals AS (
    SELECT lower(trim(search_query, ' ')) AS query, sum(clicks)::BIGINT AS clicks,
        sum(impressions)::BIGINT AS impressions, sum(clicks) / nullif(sum(impressions), 0) AS ctr,
        sum(avg_position * impressions) FILTER (NOT isnan(avg_position))
            / nullif(sum(impressions) FILTER (NOT isnan(avg_position)), 0) AS position
    FROM search_queries WHERE query <> '' AND NOT contains(query, 'acme') GROUP BY query
)
SELECT (row_number() OVER (ORDER BY clicks DESC, query))::INT AS query_rank, *
FROM totals QUALIFY query_rank <= 100
