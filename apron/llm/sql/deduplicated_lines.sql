WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number FROM split
), filled AS (
    SELECT doc_id, number, trim(line, E' \t\n\f\r' || chr(11)) AS content
    FROM lines
    WHERE content != ''
), windows AS (
    SELECT doc_id, number AS first_line, lead(number, 2) OVER in_text AS last_line,
        [content, lead(content) OVER in_text, lead(content, 2) OVER in_text] AS passage
    FROM filled
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY number)
), later AS (
    SELECT * FROM windows
    WHERE last_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, first_line) > 1
), judged AS (
    SELECT *, EXISTS (
        FROM later WHERE later.doc_id = lines.doc_id AND number BETWEEN first_line AND last_line
    ) AS covered
    FROM lines
), shortened AS (
    SELECT doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT covered), '') AS remaining,
        count(*) AS n_lines,
        count(*) FILTER (covered) AS n_removed_lines
    FROM judged
    GROUP BY doc_id
)
SELECT doc_id, if(text IS NULL, NULL, remaining) AS text, n_lines, n_removed_lines
FROM documents JOIN shortened USING (doc_id)
