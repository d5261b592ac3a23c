-- relay_sequence_feed: reference result in DuckDB SQL over the stored tables.
WITH seq_json AS (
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
    FROM seq_json WHERE json_type(j, '$.id') = 'VARCHAR')
SELECT * FROM sequence_feed
