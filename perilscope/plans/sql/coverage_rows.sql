-- Earthquake coverage rows with dense ids in LOCNUM order, ties by loss type.
WITH long AS (
    SELECT n.*, u.losstype, u.Value FROM locations AS n,
    LATERAL (VALUES (1, EQCV1VAL), (2, EQCV2VAL), (3, EQCV3VAL)) AS u(losstype, Value)
)
SELECT LOCNUM, ACCNTNUM, LOCNAME, CNTRYCODE, POSTALCODE, LATITUDE, LONGITUDE, BLDGCLASS, OCCTYPE, YEARBUILT, NUMSTORIES,
       WSCV1VAL, WSCV2VAL, WSCV3VAL, CAST(losstype AS INTEGER) AS losstype, CAST(Value AS DOUBLE) AS Value,
       CAST(CASE WHEN losstype = 2 THEN 3 ELSE 0 END AS INTEGER) AS COVGMODE, CAST(losstype + 6 AS INTEGER) AS labelid,
       row_number() OVER (ORDER BY LOCNUM, losstype) AS LOCCVGID
FROM long
