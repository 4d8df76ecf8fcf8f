SELECT pos, area, count(*) AS reviews, count(*) FILTER (stars BETWEEN 1 AND 5) AS rated,
    avg(stars) FILTER (stars BETWEEN 1 AND 5) AS mean_stars,
    count(*) FILTER (stars IN (1, 2)) AS negative, negative / count(*) AS negative_share
FROM reviews LEFT JOIN salons ON pos_code = pos
GROUP BY pos, area
