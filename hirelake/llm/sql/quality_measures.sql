WITH parts AS (
    SELECT doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]') AS symbols,
           regexp_extract_all(coalesce(text, ''), '[^\n]*[^\x20\x09-\x0D][^\n]*') AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
), triples AS (
    SELECT doc_id, place,
           word || ' ' || lead(word, 1) OVER in_order || ' ' || lead(word, 2) OVER in_order AS triple
    FROM placed
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM triples QUALIFY count(triple) OVER (PARTITION BY doc_id, triple) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS places
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated)
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(symbols) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(places, 0) AS n_repeat_words,
       len(words) < 50 OR 100 * coalesce(places, 0) > 50 * len(words) AS base_failed
FROM parts LEFT JOIN covered USING (doc_id)
