WITH numbers AS (
    SELECT doc_seq,
           CASE WHEN regexp_full_match(COLUMNS('patent_(num_.*|processing_time|year)'), '[0-9]{1,9}')
                THEN TRY_CAST(COLUMNS('patent_(num_.*|processing_time|year)') AS INTEGER) END AS '\1'
    FROM releases
)
SELECT doc_seq, patent_number, grant_date, num_claims AS claims, processing_time AS processing_days, cited_by,
       num_combined_citations AS citations_made,
       concat_ws(',',
           CASE WHEN patent_number IS NULL THEN 'no_number' END,
           CASE WHEN grant_date IS NULL THEN 'bad_date' END,
           CASE WHEN patent_num_claims IS NOT NULL AND num_claims IS NULL
                  OR patent_processing_time IS NOT NULL AND processing_time IS NULL
                  OR patent_num_cited_by_us_patents IS NOT NULL AND cited_by IS NULL
                  OR patent_num_combined_citations IS NOT NULL AND num_combined_citations IS NULL THEN 'bad_count' END,
           CASE WHEN numbers.year != year(grant_date) THEN 'wrong_year' END,
           CASE WHEN num_foreign_citations::BIGINT + num_us_application_citations + num_us_patent_citations
                     != num_combined_citations THEN 'wrong_sum' END) AS problems
FROM releases JOIN numbers USING (doc_seq)
