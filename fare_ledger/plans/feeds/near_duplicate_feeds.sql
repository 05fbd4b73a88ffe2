WITH holdings AS (
    SELECT *, count(*) OVER (PARTITION BY file_name) AS size
    FROM (SELECT DISTINCT file_name, doc_no FROM operations WHERE doc_no IS NOT NULL)
)
SELECT a.file_name AS file_a, b.file_name AS file_b,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM holdings a JOIN holdings b ON a.doc_no = b.doc_no AND a.file_name < b.file_name
GROUP BY a.file_name, b.file_name, a.size, b.size
HAVING similarity >= 0.8
