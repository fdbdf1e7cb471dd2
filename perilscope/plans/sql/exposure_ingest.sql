-- Every location row with its first broken rule.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY LOCNUM) AS rn FROM locations)
SELECT LOCNUM, ACCNTNUM, LOCNAME, CNTRYCODE, POSTALCODE, LATITUDE, LONGITUDE, BLDGCLASS, OCCTYPE, YEARBUILT, NUMSTORIES,
       EQCV1VAL, EQCV2VAL, EQCV3VAL, WSCV1VAL, WSCV2VAL, WSCV3VAL,
       CASE WHEN LOCNUM IS NULL THEN 'no_locnum'
            WHEN rn > 1 THEN 'repeated'
            WHEN coalesce(EQCV1VAL, 0) = 0 AND coalesce(EQCV2VAL, 0) = 0 AND coalesce(EQCV3VAL, 0) = 0
             AND coalesce(WSCV1VAL, 0) = 0 AND coalesce(WSCV2VAL, 0) = 0 AND coalesce(WSCV3VAL, 0) = 0 THEN 'no_values'
            WHEN EQCV1VAL < 0 OR EQCV2VAL < 0 OR EQCV3VAL < 0 OR WSCV1VAL < 0 OR WSCV2VAL < 0 OR WSCV3VAL < 0 THEN 'negative_value'
       END AS Issue
FROM r
