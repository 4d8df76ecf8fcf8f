WITH titles AS (
    SELECT DISTINCT file_name, title, list_position(cells, title) AS place
    FROM (SELECT *, unnest(cells) AS title FROM sheet_rows WHERE sheet = 'basket' AND row_no = 0)
    WHERE regexp_full_match(title, '\d{4}')
), baskets AS (
    SELECT file_name, row_no, title::INT AS year, cells[1] AS team_label,
        (SELECT min(pos_code) FROM salons s WHERE s.team_label = cells[1]) AS pos_code,
        cells[place]::DECIMAL(18, 2) AS aov
    FROM sheet_rows JOIN titles USING (file_name)
    WHERE row_no > 0 AND cells[1] NOT IN ('Total', 'POS Praga CZ', 'eCommerce CZ')
        AND NOT starts_with(cells[1], 'Zastosowane filtry')
        AND regexp_full_match(cells[place], '\d+(\.\d{1,2})?')
)
SELECT *, CASE WHEN count(*) OVER sheet_row > 1 THEN
    arg_max(aov, year) OVER sheet_row / nullif(arg_min(aov, year) OVER sheet_row, 0) - 1
    END AS growth
FROM baskets
WINDOW sheet_row AS (PARTITION BY file_name, row_no)
