SELECT main_section AS section_id, grant_year, count(*) AS patents, avg(days) AS mean_days,
       quantile_cont(days, 0.5) AS p50_days, quantile_cont(days, 0.9) AS p90_days, max(days) AS max_days
FROM (SELECT *, TRY_CAST(patent_processing_time AS INTEGER) AS days FROM dated_patents)
WHERE regexp_full_match(patent_processing_time, '[0-9]{1,9}')
GROUP BY ALL
