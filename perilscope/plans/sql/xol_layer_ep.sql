-- Per-occurrence 4m xs 1m layer on portfolio events: layer OEP and AEP at the targets, and layer AAL.
WITH clean AS (
    SELECT PeriodId, EventId, date_trunc('millisecond', EventDate) AS EventDate, CASE WHEN isnan(Loss) THEN NULL ELSE Loss END AS Loss
    FROM (SELECT PeriodId, EventId, EventDate, least(greatest(L - 1000000, 0), 4000000) AS Loss FROM (SELECT PeriodId, EventId, date_trunc('millisecond', EventDate) AS EventDate, sum(CASE WHEN isnan(Loss) THEN NULL ELSE Loss END) AS L FROM gu_losses WHERE PeriodId IS NOT NULL GROUP BY ALL) WHERE L IS NOT NULL)
    WHERE PeriodId IS NOT NULL AND TRUE
), ev AS (
    SELECT PeriodId, EventId, EventDate, sum(Loss) AS L FROM clean GROUP BY ALL
), per AS (
    SELECT PeriodId, max(L) AS OEP, coalesce(sum(L), 0) AS AEP FROM ev GROUP BY ALL
), lng AS (
    SELECT PeriodId, 'OEP' AS Basis, OEP AS L FROM per
    UNION ALL
    SELECT PeriodId, 'AEP' AS Basis, AEP AS L FROM per
), rk AS (
    SELECT *, row_number() OVER (PARTITION BY Basis ORDER BY L DESC NULLS LAST, PeriodId) AS k FROM lng
), cv AS (
    SELECT *, round_even(k / 250000.0, 6) AS c, round_even((k + 1) / 250000.0, 6) AS cn FROM rk
), cv2 AS (
    SELECT *, CASE WHEN c = 0 THEN NULL ELSE 1.0 / c END AS RP,
           (L - lead(L) OVER (PARTITION BY Basis ORDER BY k)) * (c + cn) * 0.5 AS t
    FROM cv
), cv3 AS (
    SELECT *, L + RP * sum(t) OVER (PARTITION BY Basis ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS TCE FROM cv2
), targets AS (
    SELECT * FROM (VALUES (1, 10000.0), (2, 5000.0), (3, 1000.0), (4, 500.0), (5, 250.0), (6, 200.0), (7, 100.0), (8, 50.0), (9, 25.0), (10, 10.0), (11, 5.0), (12, 2.0)) AS t(pos, T)
), dist AS (
    SELECT t.pos, o.k, abs(o.RP - t.T) AS d
    FROM cv3 o CROSS JOIN targets t
    WHERE o.RP IS NOT NULL AND o.Basis = 'OEP'
), chosen AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY pos ORDER BY d, k) AS rn FROM dist
    ) WHERE rn = 1
), wide AS (
    SELECT ch.pos, o.L AS OEP_L, o.RP, a.L AS AEP_L FROM chosen ch
    JOIN cv3 o ON o.Basis = 'OEP' AND o.k = ch.k JOIN cv3 a ON a.Basis = 'AEP' AND a.k = ch.k
)
SELECT EPType, Loss, ReturnPeriod FROM (
    SELECT 1 AS o, pos, 'OEP' AS EPType, OEP_L AS Loss, RP AS ReturnPeriod FROM wide
    UNION ALL SELECT 2, pos, 'AEP', AEP_L, RP FROM wide
    UNION ALL SELECT 3, 99, 'AAL', coalesce(sum(Loss), 0) / 250000.0, CAST(NULL AS DOUBLE) FROM clean
)
