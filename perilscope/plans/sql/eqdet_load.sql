-- One defaulted earthquake-detail row per location row, 10,000 rows per shard.
WITH n AS (SELECT LOCNUM, row_number() OVER (ORDER BY LOCNUM) AS id FROM locations)
SELECT CAST((id - 1) // 10000 AS INTEGER) AS Shard, CAST(id AS BIGINT) AS EQDETID, CAST(LOCNUM AS BIGINT) AS LOCID,
       ' ' AS MMI_VERSION, ' ' AS RMSCLASS, ' ' AS ISOCLASS, ' ' AS ATCCLASS, ' ' AS FIRECLASS, ' ' AS USERCLASS,
       ' ' AS ATCOCC, ' ' AS SICOCC, ' ' AS ISOOCC, ' ' AS IBCOCC, ' ' AS USEROCC, 100 AS PCNTCOMPLT, 1 AS ISVALID, -1 AS DI,
       TIMESTAMP '9999-12-31 00:00:00' AS STARTDATE, TIMESTAMP '9999-12-31 00:00:00' AS YEARUPGRAD,
       TIMESTAMP '9999-12-31 00:00:00' AS YEARSPNKLR, TIMESTAMP '9999-12-31 00:00:00' AS COMPDATE,
       'USD' AS NONRANKINGSITEDEDCUR, 'USD' AS NONRANKINGCOMBINEDDEDCUR, 'USD' AS SITEDEDCUR, 'USD' AS COMBINEDLIMCUR,
       'USD' AS COMBINEDDEDCUR, 'USD' AS SITELIMCUR, 0.0 AS SITEDEDAMT, 0.0 AS SITELIMAMT, 0.0 AS SOILTYPE, 0.0 AS LIQUEFACT,
       0.0 AS LANDSLIDE, 0 AS NUMBLDGS
FROM n
