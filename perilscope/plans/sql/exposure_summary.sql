-- Insured value by country and peril over distinct locations.
WITH loc AS (SELECT DISTINCT ON (LOCNUM) * FROM locations), long AS (
    SELECT upper(trim(CNTRYCODE)) AS Country, 'EQ' AS Peril, LOCNUM, EQCV1VAL AS v1, EQCV2VAL AS v2, EQCV3VAL AS v3 FROM loc
    UNION ALL
    SELECT upper(trim(CNTRYCODE)), 'WS', LOCNUM, WSCV1VAL, WSCV2VAL, WSCV3VAL FROM loc
)
SELECT Country, Peril, count(DISTINCT LOCNUM) AS Locations, coalesce(sum(v1), 0) AS Building, coalesce(sum(v2), 0) AS Contents,
       coalesce(sum(v3), 0) AS BI, coalesce(sum(v1), 0) + coalesce(sum(v2), 0) + coalesce(sum(v3), 0) AS TIV
FROM long GROUP BY Country, Peril
