-- histogram: reference result in DuckDB SQL over the stored tables.
WITH numeric AS (
    SELECT point_id, series,
           CASE WHEN regexp_full_match(trim(x, E' \t\n\r\f\v'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trim(x, E' \t\n\r\f\v') AS DOUBLE) END AS x,
           CASE WHEN regexp_full_match(trim(y, E' \t\n\r\f\v'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trim(y, E' \t\n\r\f\v') AS DOUBLE) END AS y
    FROM metric_points),
rows_ AS (SELECT * FROM numeric WHERE x IS NOT NULL AND y IS NOT NULL), st AS (
    SELECT series, count(*) AS n, min(y) AS lo, max(y) AS hi FROM rows_ GROUP BY series),
steps AS (
    SELECT *, (hi - lo) / least(50, ceil(sqrt(n))) AS r FROM st WHERE hi > lo),
nice AS (
    SELECT *, pow(10, floor(log10(r))) AS base, r / pow(10, floor(log10(r))) AS f FROM steps),
stepped AS (
    SELECT series, lo, hi, base * CASE WHEN f < sqrt(2) THEN 1 WHEN f < sqrt(10) THEN 2 WHEN f < sqrt(50) THEN 5 ELSE 10 END AS step
    FROM nice),
bins AS (
    SELECT series, step, unnest(range(CAST(floor(lo / step) AS BIGINT), CAST(floor(hi / step) AS BIGINT) + 1)) AS k FROM stepped)
SELECT b.series, b.k * b.step AS lo, (b.k + 1) * b.step AS hi,
       (SELECT count(*) FROM rows_ r WHERE r.series = b.series AND floor(r.y / b.step) = b.k) AS n
FROM bins b
UNION ALL
SELECT series, lo, lo AS hi, n FROM st WHERE hi = lo
