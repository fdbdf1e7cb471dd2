-- LOCNUMs on more than one row and whether the copies agree.
SELECT LOCNUM, count(*) AS Copies, count(DISTINCT (LOCNUM, ACCNTNUM, LOCNAME, CNTRYCODE, POSTALCODE, LATITUDE, LONGITUDE, BLDGCLASS,
       OCCTYPE, YEARBUILT, NUMSTORIES, EQCV1VAL, EQCV2VAL, EQCV3VAL, WSCV1VAL, WSCV2VAL, WSCV3VAL)) = 1 AS Identical
FROM locations WHERE LOCNUM IS NOT NULL GROUP BY LOCNUM HAVING count(*) >= 2
