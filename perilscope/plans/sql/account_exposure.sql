-- Insured value and location count per account over distinct locations.
WITH loc AS (SELECT DISTINCT ON (LOCNUM) * FROM locations)
SELECT ACCNTNUM, count(DISTINCT LOCNUM) AS Locations,
       coalesce(sum(coalesce(EQCV1VAL, 0) + coalesce(EQCV2VAL, 0) + coalesce(EQCV3VAL, 0)), 0) AS TIV_EQ,
       coalesce(sum(coalesce(WSCV1VAL, 0) + coalesce(WSCV2VAL, 0) + coalesce(WSCV3VAL, 0)), 0) AS TIV_WS
FROM loc GROUP BY ACCNTNUM
