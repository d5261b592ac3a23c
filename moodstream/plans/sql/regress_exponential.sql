-- regress_exponential: reference result in DuckDB SQL over the stored tables.
WITH numeric AS (
    SELECT point_id, series,
           CASE WHEN regexp_full_match(trim(x, E' \t\n\r\f\v'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trim(x, E' \t\n\r\f\v') AS DOUBLE) END AS x,
           CASE WHEN regexp_full_match(trim(y, E' \t\n\r\f\v'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trim(y, E' \t\n\r\f\v') AS DOUBLE) END AS y
    FROM metric_points),
rows_ AS (SELECT * FROM numeric WHERE x IS NOT NULL AND y IS NOT NULL), s AS (
    SELECT series, count(*) AS n, sum(y) AS sy, sum(x * y) AS sxy, sum(x * x * y) AS sxxy, sum(y * ln(y)) AS sylny,
           sum(x * y * ln(y)) AS sxylny
    FROM rows_ WHERE y > 0 GROUP BY series)
SELECT series, n, CASE WHEN sy * sxxy - sxy * sxy <> 0 THEN exp((sxxy * sylny - sxy * sxylny) / (sy * sxxy - sxy * sxy)) END AS a,
       CASE WHEN sy * sxxy - sxy * sxy <> 0 THEN (sy * sxylny - sxy * sylny) / (sy * sxxy - sxy * sxy) END AS b
FROM s
