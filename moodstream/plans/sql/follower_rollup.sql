-- follower_rollup: reference result in DuckDB SQL over the stored tables.
WITH fans_msgs AS (
    SELECT msg_id, received_at::TIMESTAMP AS received_at, string_split(value, '|') AS p FROM result_messages
    WHERE topic = 'fans_stat' AND value IS NOT NULL),
fans_ok AS (
    SELECT msg_id, received_at, list_transform(p, lambda x: TRY_CAST(x AS BIGINT)) AS c FROM fans_msgs
    WHERE len(p) = 8 AND list_bool_and(list_transform(p, lambda x: regexp_full_match(x, '[0-9]+')))
      AND list_bool_and(list_transform(p, lambda x: TRY_CAST(x AS BIGINT) IS NOT NULL))), bands AS (
    SELECT msg_id, list_sum(c) AS total,
           [c[1] + c[2], c[3], c[4], c[5], c[6] + c[7] + c[8]] AS b FROM fans_ok)
SELECT msg_id, CAST(i AS INTEGER) AS band, b[i] AS n, CASE WHEN total > 0 THEN b[i] / total END AS share
FROM bands, range(1, 6) r(i)
