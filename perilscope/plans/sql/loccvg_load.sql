-- Earthquake coverage rows on the loccvg columns, 30,000 rows per shard.
WITH c AS (
    SELECT n.LOCNUM, u.losstype, u.Value, row_number() OVER (ORDER BY n.LOCNUM, u.losstype) AS id FROM locations AS n,
    LATERAL (VALUES (1, EQCV1VAL), (2, EQCV2VAL), (3, EQCV3VAL)) AS u(losstype, Value)
)
SELECT CAST((id - 1) // 30000 AS INTEGER) AS Shard, CAST(id AS BIGINT) AS LOCCVGID, CAST(LOCNUM AS BIGINT) AS LOCID,
       CAST(losstype + 6 AS INTEGER) AS LABELID, CAST(losstype AS INTEGER) AS LOSSTYPE, 1 AS PERIL, CAST(Value AS DOUBLE) AS VALUEAMT,
       'USD' AS VALUECUR, 0.0 AS LIMITAMT, 'USD' AS LIMITCUR, 0.0 AS DEDUCTAMT, 'USD' AS DEDUCTCUR, 0 AS DEDUCTTYPE,
       0.0 AS NONRANKINGDEDUCTAMT, 'USD' AS NONRANKINGDEDUCTCUR, CAST(CASE WHEN losstype = 2 THEN 3 ELSE 0 END AS INTEGER) AS COVGMODE,
       1 AS ISVALID, 12 AS BIPOI, 0 AS PAYOUTTYPE, 0 AS WAITINGPERIOD
FROM c
