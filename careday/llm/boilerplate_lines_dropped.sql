-- Documents and the number of lines that more than 5 % (and at least 5) of their source's pages hold.
-- Copies of a page count once: page_copies has the original of every document's text.
WITH split_lines AS (
    SELECT doc_id, source, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS line
    FROM (SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line FROM documents)),
pages AS (SELECT source, count(DISTINCT original) AS pages FROM documents JOIN page_copies USING (doc_id) GROUP BY source),
common AS (
    SELECT source, line
    FROM split_lines JOIN pages USING (source) JOIN page_copies USING (doc_id)
    WHERE line <> ''
    GROUP BY source, line, pages
    HAVING count(DISTINCT original) > 0.05 * pages AND count(DISTINCT original) >= 5)
SELECT d.doc_id, count(c.line) AS lines_dropped
FROM documents d
LEFT JOIN split_lines l ON l.doc_id = d.doc_id
LEFT JOIN common c ON c.source = l.source AND c.line = l.line
GROUP BY d.doc_id
