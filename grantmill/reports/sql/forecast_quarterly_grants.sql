WITH span AS (
    SELECT date_trunc('quarter', min(grant_date)) AS first_day,
           date_diff('quarter', min(grant_date), max(grant_date)) + 1 AS quarters
    FROM dated_patents
), counts AS (
    SELECT group_id, date_diff('quarter', first_day, grant_date) AS x, count(*) AS y
    FROM (SELECT unnest(group_ids) AS group_id, grant_date FROM dated_patents), span
    GROUP BY ALL
), lines AS (
    SELECT group_id, avg(x) AS mean_x, avg(coalesce(y, 0)) AS mean_y,
           CASE WHEN count(*) > 1 THEN regr_slope(coalesce(y, 0), x) ELSE 0 END AS rise
    FROM (SELECT DISTINCT group_id, unnest(range(quarters)) AS x FROM counts, span)
    LEFT JOIN counts USING (group_id, x)
    GROUP BY group_id
)
SELECT group_id, (first_day + to_months(3 * x))::DATE AS quarter_start, round(rise, 9) + 0 AS slope,
       round(greatest(mean_y + rise * (x - mean_x), 0), 9) AS forecast
FROM lines, (SELECT first_day, unnest(range(quarters, quarters + 4)) AS x FROM span)
