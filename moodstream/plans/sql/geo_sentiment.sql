-- geo_sentiment: reference result in DuckDB SQL over the stored tables.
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
    FROM scored WHERE nlp IS NOT NULL AND nb IS NOT NULL AND dl IS NOT NULL AND lat0 IS NOT NULL AND lon0 IS NOT NULL)
SELECT CAST(floor(lat) AS INTEGER) AS cell_lat, CAST(floor(lon) AS INTEGER) AS cell_lon, count(*) AS n,
       avg(nb) AS mean_nb, avg(nlp) AS mean_nlp
FROM scored_feed WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL
