"""Reference DuckDB SQL that the tests run to verify the exact parts of the corpus queries.

The statements favour clarity over performance.
"""

TEXT_STATISTICS_SQL = r"""
WITH split AS (
  SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
         [l FOR l IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
  FROM documents
), windows AS (
  SELECT doc_id, unnest(range(1, len(words) - 6)) AS start,
         unnest([array_to_string(words[i:i + 7], ' ') FOR i IN range(1, len(words) - 6)]) AS phrase
  FROM split
), repeats AS (
  SELECT doc_id, count(DISTINCT place) AS repeated
  FROM (
    SELECT doc_id, unnest(range(start, start + 8)) AS place
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
  )
  GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       coalesce(len(regexp_extract_all(array_to_string(words, ''), '[#*$%&|<>]')), 0) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""

BASE_LICENSE_PHRASES_SQL = r"""
WITH split AS (
  SELECT doc_id, regexp_extract_all(
           translate(coalesce(text, ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM documents
), places AS (
  SELECT doc_id, unnest(range(len(words))) AS start,
         unnest([CASE WHEN words[i + 1:i + 4] = ['under', 'the', 'mit', 'license'] THEN 'mit'
                      WHEN words[i + 1:i + 4] = ['apache', 'license', 'version', '2']
                      THEN 'apache-2'
                      WHEN words[i + 1:i + 3] = ['cc', 'by', 'nc'] THEN 'cc-by-nc' END
                 FOR i IN range(len(words))]) AS label
  FROM split
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base,
       min(start) AS first_word, max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN (FROM places WHERE label IS NOT NULL) USING (doc_id)
GROUP BY ALL
"""
