-- training_sequences: reference result in DuckDB SQL over the stored tables.
WITH docs AS (
    SELECT path, regexp_extract(path, '(?:^|/)reviews/(train|test)/(pos|neg)/([^/]+)\.txt$', 1) AS split,
           regexp_extract(path, '(?:^|/)reviews/(train|test)/(pos|neg)/([^/]+)\.txt$', 2) AS label, text
    FROM review_files WHERE regexp_matches(path, '(?:^|/)reviews/(train|test)/(pos|neg)/([^/]+)\.txt$')),
toks AS (
    SELECT path, split, label,
           list_transform(list_filter(regexp_split_to_array(text, '[ \t\n\r\f]+'), lambda p: p <> ''),
                          lambda p: lower(regexp_replace(p, '[0-9.:,"''()\[\]|/?!;]', '', 'g'))) AS tokens
    FROM docs), flat AS (
    SELECT path, split, label, unnest(tokens) AS word, unnest(range(len(tokens))) AS pos FROM toks),
known AS (
    SELECT f.path, f.split, CASE f.label WHEN 'pos' THEN 0 ELSE 1 END AS label_index, f.pos, f.word, w.vector,
           row_number() OVER (PARTITION BY f.path ORDER BY f.pos) - 1 AS step,
           count(*) OVER (PARTITION BY f.path) AS k
    FROM flat f JOIN word_vectors w ON w.word = f.word)
SELECT path, split, CAST(label_index AS INTEGER) AS label_index, CAST(least(k, 256) AS INTEGER) AS steps,
       CAST(step AS INTEGER) AS step, word, vector
FROM known WHERE step < 256
