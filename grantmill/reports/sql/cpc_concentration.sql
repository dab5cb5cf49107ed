WITH shares AS (
    SELECT group_id, grant_year, owner, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY group_id, grant_year) AS share
    FROM (SELECT unnest(group_ids) AS group_id, grant_year, owner FROM dated_patents WHERE owner IS NOT NULL)
    GROUP BY group_id, grant_year, owner
)
SELECT group_id, grant_year, sum(n)::BIGINT AS patents, count(*) AS owners, sum(share * share) AS hhi,
       first(owner ORDER BY n DESC, owner) AS top_owner, max(share) AS top_share
FROM shares
GROUP BY ALL
