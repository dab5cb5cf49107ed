WITH RECURSIVE items AS (SELECT patent_number, unnest(group_ids) AS item FROM patents),
total AS (SELECT count(DISTINCT patent_number) AS n FROM items),
shares AS (SELECT *, count(*) OVER (PARTITION BY item) / n AS share FROM items, total),
subsets AS (
    SELECT patent_number, [item] AS members, share AS by_chance FROM shares
    UNION ALL
    SELECT patent_number, list_append(members, item), by_chance * share
    FROM subsets JOIN shares USING (patent_number)
    WHERE item > members[-1]
)
SELECT array_to_string(members, ',') AS group_ids, len(members)::INTEGER AS set_size, count(*) AS patents,
       count(*) / n / min(by_chance) AS lift
FROM subsets, total
WHERE len(members) > 1
GROUP BY members, n
HAVING count(*) >= 3 AND count(*) * 500 >= n
