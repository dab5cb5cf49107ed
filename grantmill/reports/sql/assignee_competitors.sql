WITH held AS (SELECT unnest(holders) AS id, group_ids FROM patents WHERE len(group_ids) > 0),
candidates AS (SELECT id, count(*) AS n FROM held GROUP BY id HAVING n >= 5),
cells AS (
    SELECT id, group_id, count(*) AS weight, sqrt(sum(count(*) * count(*)) OVER (PARTITION BY id)) AS norm
    FROM (SELECT id, unnest(group_ids) AS group_id FROM held SEMI JOIN candidates USING (id))
    GROUP BY id, group_id
), pairs AS (
    SELECT ours.id AS assignee_id, theirs.id AS competitor_id,
           sum(ours.weight * theirs.weight / ours.norm / theirs.norm) AS similarity, count(*)::INTEGER AS shared_groups
    FROM cells AS ours JOIN cells AS theirs ON ours.group_id = theirs.group_id AND ours.id != theirs.id
    WHERE ours.id IN (SELECT id FROM candidates ORDER BY n DESC, id LIMIT 100)
    GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY assignee_id ORDER BY round(similarity, 9) DESC, competitor_id))::INTEGER
          AS competitor_rank
FROM pairs
QUALIFY competitor_rank <= 5
