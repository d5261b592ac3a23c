-- language_rollup: reference result in DuckDB SQL over the stored tables.
WITH lang_msgs AS (
    SELECT msg_id, received_at::TIMESTAMP AS received_at, value::JSON AS j FROM result_messages
    WHERE topic = 'lang_stat' AND value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'),
lang_entries AS (
    SELECT msg_id, received_at, k, json_type(j, '$."' || k || '"') AS t,
           TRY_CAST(json_extract_string(j, '$."' || k || '"') AS BIGINT) AS v
    FROM lang_msgs, unnest(json_keys(j)) AS u(k)),
lang_ok AS (
    SELECT msg_id FROM lang_msgs
    EXCEPT SELECT msg_id FROM lang_entries WHERE t NOT IN ('BIGINT', 'UBIGINT') OR v IS NULL OR v < 0),
lang_rollup AS (
    SELECT m.msg_id, m.received_at,
           COALESCE(sum(v) FILTER (WHERE k = 'en'), 0) AS en, COALESCE(sum(v) FILTER (WHERE k = 'fr'), 0) AS fr,
           COALESCE(sum(v) FILTER (WHERE k = 'es'), 0) AS es, COALESCE(sum(v) FILTER (WHERE k = 'pt'), 0) AS pt,
           COALESCE(sum(v) FILTER (WHERE k NOT IN ('en', 'fr', 'es', 'pt')), 0) AS other
    FROM lang_msgs m JOIN lang_ok USING (msg_id) LEFT JOIN lang_entries e USING (msg_id)
    GROUP BY m.msg_id, m.received_at)
SELECT msg_id, received_at, CAST(en AS BIGINT) AS en, CAST(fr AS BIGINT) AS fr, CAST(es AS BIGINT) AS es, CAST(pt AS BIGINT) AS pt, CAST(other AS BIGINT) AS other FROM lang_rollup
