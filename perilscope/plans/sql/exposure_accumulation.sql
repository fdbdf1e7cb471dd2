WITH place AS (
    SELECT row_number() OVER () AS id, LOCNUM, radians(LATITUDE) AS lat, radians(LONGITUDE) AS lon,
           coalesce(CASE WHEN isnan(EQCV1VAL) THEN 0 ELSE EQCV1VAL END, 0) + coalesce(CASE WHEN isnan(EQCV2VAL) THEN 0 ELSE EQCV2VAL END, 0)
           + coalesce(CASE WHEN isnan(EQCV3VAL) THEN 0 ELSE EQCV3VAL END, 0) AS TIV
    FROM (SELECT DISTINCT * FROM locations)
    WHERE LATITUDE BETWEEN -90 AND 90 AND LONGITUDE BETWEEN -180 AND 180 AND (LATITUDE <> 0 OR LONGITUDE <> 0)
)
SELECT a.LOCNUM, a.TIV, count(*) - 1 AS Neighbours, sum(b.TIV) AS AccumulatedTIV
FROM place a JOIN place b
  ON 2 * 6371008.8 * asin(sqrt(least(1, sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) <= 500
GROUP BY a.id, a.LOCNUM, a.TIV
