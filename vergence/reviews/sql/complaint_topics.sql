WITH topics (topic, stems) AS (
    VALUES ('service', 'obsług'), ('exam', 'badani'), ('lenses', 'szkł|szkieł|wad'),
        ('claims', 'reklamacj'), ('price', 'cen')
), counted AS (
    SELECT pos, topic, count(*) FILTER (regexp_matches(lower(review_text), stems)) AS mentions,
        mentions / count(*) AS share
    FROM reviews, topics
    WHERE stars IN (1, 2)
    GROUP BY GROUPING SETS ((pos, topic), (topic))
)
SELECT *, (row_number() OVER (PARTITION BY pos ORDER BY mentions DESC, topic))::INT AS topic_rank
FROM counted WHERE mentions > 0
