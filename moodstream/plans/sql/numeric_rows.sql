-- numeric_rows: reference result in DuckDB SQL over the stored tables.
WITH numeric AS (
    SELECT point_id, series,
           CASE WHEN regexp_full_match(trim(x, E' \t\n\r\f\v'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trim(x, E' \t\n\r\f\v') AS DOUBLE) END AS x,
           CASE WHEN regexp_full_match(trim(y, E' \t\n\r\f\v'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trim(y, E' \t\n\r\f\v') AS DOUBLE) END AS y
    FROM metric_points),
rows_ AS (SELECT * FROM numeric WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT point_id, series, x, y FROM rows_
