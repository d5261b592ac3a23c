-- feed_labels: reference result in DuckDB SQL over the stored tables.
WITH scored_parts AS (
    SELECT msg_id, received_at, string_split(value, '¦') AS p FROM result_messages
    WHERE topic = 'tweet_result' AND value IS NOT NULL),
scored AS (
    SELECT msg_id, received_at::TIMESTAMP AS received_at, p[1] AS id, p[2] AS name,
           array_to_string(p[3:len(p) - 7], '¦') AS text,
           TRY_CAST(p[len(p) - 6] AS INTEGER) AS nlp, TRY_CAST(p[len(p) - 5] AS INTEGER) AS nb,
           TRY_CAST(p[len(p) - 4] AS INTEGER) AS dl,
           TRY_CAST(p[len(p) - 3] AS DOUBLE) AS lat0, TRY_CAST(p[len(p) - 2] AS DOUBLE) AS lon0,
           p[len(p) - 1] AS image, p[len(p)] AS date
    FROM scored_parts
    WHERE len(p) >= 10
      AND regexp_full_match(p[len(p) - 6], '[+-]?[0-9]+') AND regexp_full_match(p[len(p) - 5], '[+-]?[0-9]+')
      AND regexp_full_match(p[len(p) - 4], '[+-]?[0-9]+')
      AND regexp_full_match(p[len(p) - 3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND regexp_full_match(p[len(p) - 2], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')),
scored_feed AS (
    SELECT msg_id, received_at, id, name, text, nlp, nb, dl,
           CASE WHEN lat0 = -1 AND lon0 = -1 THEN NULL ELSE lat0 END AS lat,
           CASE WHEN lat0 = -1 AND lon0 = -1 THEN NULL ELSE lon0 END AS lon, image, date
    FROM scored WHERE nlp IS NOT NULL AND nb IS NOT NULL AND dl IS NOT NULL AND lat0 IS NOT NULL AND lon0 IS NOT NULL),
seq_json AS (
    SELECT msg_id, received_at, value::JSON AS j FROM result_messages
    WHERE topic = 'sequence_result' AND value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'),
sequence_feed AS (
    SELECT msg_id, received_at::TIMESTAMP AS received_at, json_extract_string(j, '$.id') AS id,
           json_extract_string(j, '$.name') AS name, json_extract_string(j, '$.text') AS text,
           TRY_CAST(json_extract_string(j, '$.nlpPolarity') AS INTEGER) AS nlp,
           TRY_CAST(json_extract_string(j, '$.nbPolarity') AS INTEGER) AS nb,
           TRY_CAST(json_extract_string(j, '$.dlPolarity') AS INTEGER) AS dl,
           CASE WHEN TRY_CAST(json_extract_string(j, '$.latitude') AS DOUBLE) = -1
                 AND TRY_CAST(json_extract_string(j, '$.longitude') AS DOUBLE) = -1 THEN NULL
                ELSE TRY_CAST(json_extract_string(j, '$.latitude') AS DOUBLE) END AS lat,
           CASE WHEN TRY_CAST(json_extract_string(j, '$.latitude') AS DOUBLE) = -1
                 AND TRY_CAST(json_extract_string(j, '$.longitude') AS DOUBLE) = -1 THEN NULL
                ELSE TRY_CAST(json_extract_string(j, '$.longitude') AS DOUBLE) END AS lon,
           json_extract_string(j, '$.image') AS image, json_extract_string(j, '$.date') AS date
    FROM seq_json WHERE json_type(j, '$.id') = 'VARCHAR'),
merged AS (
    SELECT msg_id, 'scored' AS feed, received_at, id, name, text, nlp, nb, dl, lat, lon, image, date FROM scored_feed
    UNION ALL
    SELECT msg_id, 'sequence' AS feed, received_at, id, name, text, nlp, nb, dl, lat, lon, image, date FROM sequence_feed), methods AS (
    SELECT msg_id, 'nlp' AS method, nlp AS polarity, text FROM merged WHERE feed = 'scored'
    UNION ALL SELECT msg_id, 'nb', nb, text FROM merged WHERE feed = 'scored'
    UNION ALL SELECT msg_id, 'dl', dl, text FROM merged WHERE feed = 'sequence'),
moods AS (
    SELECT *, CASE WHEN polarity = 1 THEN 'positive' WHEN polarity = 0 AND method <> 'dl' THEN 'neutral'
                   ELSE 'negative' END AS mood FROM methods)
SELECT msg_id, method, polarity, mood,
       CASE mood WHEN 'positive' THEN chr(128525) WHEN 'neutral' THEN chr(128528) ELSE chr(128557) END AS emoji,
       (CASE mood WHEN 'positive' THEN chr(128525) WHEN 'neutral' THEN chr(128528) ELSE chr(128557) END) || ' ' ||
       CASE WHEN length(COALESCE(text, '')) < 50 THEN COALESCE(text, '') ELSE substr(text, 1, 50) || '..' END AS preview
FROM moods
