SELECT date_trunc('week', released_at)::DATE AS week_start, count(*) AS documents,
       count(*) - count(grant_date) AS undated,
       count(*) FILTER (date_trunc('quarter', released_at) > date_trunc('quarter', grant_date)) AS late,
       max(released_at::DATE - grant_date)::INTEGER AS max_delay_days
FROM releases
GROUP BY ALL
