WITH RECURSIVE links AS (
    SELECT DISTINCT a.file_name AS one, b.file_name AS other
    FROM operations a JOIN operations b USING (doc_no)
),
reach(file_name, reached) AS (
    SELECT file_name, file_name FROM feed_files
    UNION
    SELECT file_name, other FROM reach JOIN links ON one = reached
),
members AS (SELECT file_name, min(reached) AS group_file FROM reach GROUP BY file_name),
figures AS (
    SELECT group_file, count(DISTINCT file_name) AS group_size,
           count(DISTINCT doc_no) AS group_documents
    FROM members LEFT JOIN operations USING (file_name) GROUP BY group_file
)
SELECT file_name, group_file, group_size, group_documents
FROM members JOIN figures USING (group_file)
