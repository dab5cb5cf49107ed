WITH homes AS (
    SELECT patent_number, i.inventor_id AS id, TRY_CAST(i.inventor_latitude AS DOUBLE) AS lat,
           TRY_CAST(i.inventor_longitude AS DOUBLE) AS lon
    FROM (SELECT patent_number, unnest(inventors) AS i, unnest(range(len(inventors))) AS place FROM patents)
    WHERE id IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
      AND regexp_full_match(i.inventor_latitude, '-?[0-9]+(\.[0-9]+)?')
      AND regexp_full_match(i.inventor_longitude, '-?[0-9]+(\.[0-9]+)?')
    QUALIFY row_number() OVER (PARTITION BY patent_number, id ORDER BY place) = 1
), pairs AS (
    SELECT patent_number, a.id,
           2 * 6371 * asin(least(1, sqrt(
               sin(radians(a.lat - b.lat) / 2) ** 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon - b.lon) / 2) ** 2))) AS km
    FROM homes AS a JOIN homes AS b USING (patent_number)
    WHERE a.id != b.id
)
SELECT patent_number, count(DISTINCT id)::INTEGER AS members, avg(km) AS mean_km, max(km) AS max_km
FROM pairs
GROUP BY patent_number
