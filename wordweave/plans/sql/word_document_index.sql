-- Unstemmed index of the documents table: split, lower-case, strip marks, drop empties
-- and exact stop-list words, then the sorted distinct documents of each word.
WITH tokens AS (
  SELECT doc_id, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS token FROM documents
),
words AS (
  SELECT doc_id,
         regexp_replace(regexp_replace(lower(token), '^[.,''"(\[]{1,2}', ''), '[.,''":)\]]{1,2}\z', '') AS word
  FROM tokens
),
kept AS (
  SELECT DISTINCT doc_id, word FROM words
  WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words)
)
SELECT word, list_sort(list(doc_id)) AS doc_ids, count(*) AS n_docs FROM kept GROUP BY word
