-- read_review_dirs: reference result in DuckDB SQL over the stored tables.
WITH docs AS (
    SELECT path, regexp_extract(path, '(?:^|/)reviews/(train|test)/(pos|neg)/([^/]+)\.txt$', 1) AS split,
           regexp_extract(path, '(?:^|/)reviews/(train|test)/(pos|neg)/([^/]+)\.txt$', 2) AS label, text
    FROM review_files WHERE regexp_matches(path, '(?:^|/)reviews/(train|test)/(pos|neg)/([^/]+)\.txt$')),
toks AS (
    SELECT path, split, label,
           list_transform(list_filter(regexp_split_to_array(text, '[ \t\n\r\f]+'), lambda p: p <> ''),
                          lambda p: lower(regexp_replace(p, '[0-9.:,"''()\[\]|/?!;]', '', 'g'))) AS tokens
    FROM docs)
SELECT path, split, label, text FROM docs
