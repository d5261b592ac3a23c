-- account_profiles: reference result in DuckDB SQL over the stored tables.
WITH raw AS (
    SELECT line_id, received_at, topic, value,
           CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'
                     AND regexp_matches(value, '^\s*\{') THEN value::JSON END AS o
    FROM post_lines
), typed AS (
    SELECT line_id, received_at, value, o,
           CASE WHEN json_type(o, '$.id') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(o, '$.id') AS BIGINT) END AS id,
           json_extract_string(o, '$.created_at') AS created_text,
           COALESCE(json_extract_string(o, '$.extended_tweet.full_text'), json_extract_string(o, '$.full_text'),
                    json_extract_string(o, '$.text')) AS raw_text
    FROM raw
), classified AS (
    SELECT *,
           CASE WHEN regexp_full_match(created_text, '[A-Z][a-z]{2} [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}')
                THEN TRY_STRPTIME(substr(created_text, 5), '%b %d %H:%M:%S %z %Y') END AS created_at,
           CASE WHEN regexp_full_match(COALESCE(value, ''), '[ \t\r\n]*') THEN 'blank'
                WHEN o IS NULL THEN 'not_json'
                WHEN id IS NULL THEN 'no_id'
                WHEN NOT regexp_full_match(COALESCE(created_text, ''), '[A-Z][a-z]{2} [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}')
                     OR TRY_STRPTIME(substr(created_text, 5), '%b %d %H:%M:%S %z %Y') IS NULL THEN 'no_created_at'
                WHEN raw_text IS NULL THEN 'no_text'
           END AS reason
    FROM typed
), posts AS (
    SELECT line_id, received_at, id, created_at::TIMESTAMP AS created_at,
           replace(replace(replace(replace(raw_text, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&') AS text,
           json_extract_string(o, '$.lang') AS lang,
           CASE WHEN json_type(o, '$.user') = 'OBJECT' THEN TRY_CAST(json_extract_string(o, '$.user.id') AS BIGINT) END AS user_id,
           CASE WHEN json_type(o, '$.user') = 'OBJECT' THEN json_extract_string(o, '$.user.screen_name') END AS screen_name,
           CASE WHEN json_type(o, '$.user') = 'OBJECT' THEN json_extract_string(o, '$.user.lang') END AS user_lang,
           CASE WHEN json_type(o, '$.user') = 'OBJECT' THEN json_extract_string(o, '$.user.profile_image_url') END AS image_url,
           CASE WHEN json_type(o, '$.user') = 'OBJECT'
                THEN COALESCE(TRY_CAST(json_extract_string(o, '$.user.followers_count') AS INTEGER), -1) END AS followers,
           TRY_CAST(json_extract_string(o, '$.coordinates.coordinates[1]') AS DOUBLE) AS lat,
           TRY_CAST(json_extract_string(o, '$.coordinates.coordinates[0]') AS DOUBLE) AS lon,
           json_transform(json_extract(o, '$.place.bounding_box.coordinates'), '[[["DOUBLE"]]]') AS bbox
    FROM classified WHERE reason IS NULL
), latest AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, received_at DESC, line_id DESC) AS r
    FROM posts WHERE user_id IS NOT NULL),
agg AS (SELECT user_id, count(DISTINCT id) AS posts, min(created_at) AS first_seen, max(created_at) AS last_seen
        FROM posts WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT l.user_id, l.screen_name, l.image_url, l.followers, ['200', '800', '2k', '5k', '20k', '100k', '1kk', '1kk+'][CASE WHEN followers <= 200 THEN 1 WHEN followers <= 800 THEN 2 WHEN followers <= 2000 THEN 3
                WHEN followers <= 5000 THEN 4 WHEN followers <= 20000 THEN 5 WHEN followers <= 100000 THEN 6
                WHEN followers <= 1000000 THEN 7 ELSE 8 END] AS tier, a.posts, a.first_seen, a.last_seen
FROM latest l JOIN agg a USING (user_id) WHERE l.r = 1
