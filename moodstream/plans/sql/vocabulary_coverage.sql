-- vocabulary_coverage: reference result in DuckDB SQL over the stored tables.
WITH docs AS (
    SELECT path, regexp_extract(path, '(?:^|/)reviews/(train|test)/(pos|neg)/([^/]+)\.txt$', 1) AS split,
           regexp_extract(path, '(?:^|/)reviews/(train|test)/(pos|neg)/([^/]+)\.txt$', 2) AS label, text
    FROM review_files WHERE regexp_matches(path, '(?:^|/)reviews/(train|test)/(pos|neg)/([^/]+)\.txt$')),
toks AS (
    SELECT path, split, label,
           list_transform(list_filter(regexp_split_to_array(text, '[ \t\n\r\f]+'), lambda p: p <> ''),
                          lambda p: lower(regexp_replace(p, '[0-9.:,"''()\[\]|/?!;]', '', 'g'))) AS tokens
    FROM docs), flat AS (
    SELECT path, unnest(list_filter(tokens, lambda t: t <> '')) AS token FROM toks)
SELECT t.path, CAST(count(f.token) AS BIGINT) AS tokens, CAST(count(w.word) AS BIGINT) AS known,
       CASE WHEN count(f.token) > 0 THEN count(w.word) / count(f.token) END AS share
FROM toks t LEFT JOIN flat f USING (path) LEFT JOIN word_vectors w ON w.word = f.token
GROUP BY t.path
