WITH RECURSIVE worded AS (
    SELECT row_number() OVER (ORDER BY doc_id NULLS LAST, text) AS place, doc_id,
        regexp_extract_all(lower(coalesce(text, '')), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT place, shingle
    FROM (
        SELECT place, unnest(list_transform(
            range(1, greatest(len(words) - 3, 2)), lambda i: coalesce(array_to_string(words[i:i + 4], ' '), '')
        )) AS shingle
        FROM worded
    )
), sized AS (
    SELECT place, shingle, count(*) OVER (PARTITION BY place) AS size FROM shingles
), links AS (
    -- Every document is also linked to itself here.
    SELECT one.place AS a, other.place AS b
    FROM sized one JOIN sized other USING (shingle)
    GROUP BY one.place, other.place, one.size, other.size
    HAVING 5 * count(*) >= 4 * (one.size + other.size - count(*))
), reached AS (
    SELECT a, b FROM links
    UNION
    SELECT reached.a, links.b FROM reached JOIN links ON links.a = reached.b
), classes AS (
    SELECT a AS place, min(doc_id) AS class_id, count(*) AS class_size
    FROM reached JOIN worded ON worded.place = reached.b
    GROUP BY a
)
SELECT doc_id, class_id, class_size, (SELECT count(*) - 1 FROM links WHERE a = worded.place) AS n_links
FROM worded JOIN classes USING (place)
