WITH texts AS (
    SELECT patent_number, regexp_extract_all(concat_ws(' ', patent_title, patent_abstract), '[\p{L}\p{Nd}]+') AS words
    FROM patents
), corpus AS (SELECT count(*) AS total, avg(len(words)) AS mean_length FROM texts),
uses AS (
    SELECT patent_number, length, word, count(*) AS f, count(*) OVER (PARTITION BY word) AS n
    FROM (SELECT patent_number, len(words) AS length, lower(unnest(words)) AS word FROM texts)
    GROUP BY patent_number, length, word
), searches AS (
    SELECT search_text, unnest(string_split(lower(search_text), ' ')) AS word
    FROM (SELECT unnest(['denuskiba vragu', 'Revribrezoth denuskiba', 'KLÜTRAN nufemon']) AS search_text)
), scores AS (
    SELECT search_text, patent_number,
           sum(ln(1 + (total - n + 0.5) / (n + 0.5))
               * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean_length))) AS score
    FROM searches JOIN uses USING (word), corpus
    GROUP BY ALL
)
SELECT *,
       (row_number() OVER (PARTITION BY search_text ORDER BY round(score, 9) DESC, patent_number))::INTEGER AS hit_rank
FROM scores
QUALIFY hit_rank <= 20
