-- Ground-up EP table per peril (brute-force nearest row).
WITH clean AS (
    SELECT Peril, PeriodId, EventId, date_trunc('millisecond', EventDate) AS EventDate, CASE WHEN isnan(Loss) THEN NULL ELSE Loss END AS Loss
    FROM gu_losses
    WHERE PeriodId IS NOT NULL AND TRUE
), ev AS (
    SELECT Peril, PeriodId, EventId, EventDate, sum(Loss) AS L FROM clean GROUP BY ALL
), per AS (
    SELECT Peril, PeriodId, max(L) AS OEP, coalesce(sum(L), 0) AS AEP FROM ev GROUP BY ALL
), lng AS (
    SELECT Peril, PeriodId, 'OEP' AS Basis, OEP AS L FROM per
    UNION ALL
    SELECT Peril, PeriodId, 'AEP' AS Basis, AEP AS L FROM per
), rk AS (
    SELECT *, row_number() OVER (PARTITION BY Peril, Basis ORDER BY L DESC NULLS LAST, PeriodId) AS k FROM lng
), cv AS (
    SELECT *, round_even(k / 250000.0, 6) AS c, round_even((k + 1) / 250000.0, 6) AS cn FROM rk
), cv2 AS (
    SELECT *, CASE WHEN c = 0 THEN NULL ELSE 1.0 / c END AS RP,
           (L - lead(L) OVER (PARTITION BY Peril, Basis ORDER BY k)) * (c + cn) * 0.5 AS t
    FROM cv
), cv3 AS (
    SELECT *, L + RP * sum(t) OVER (PARTITION BY Peril, Basis ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS TCE FROM cv2
), targets AS (
    SELECT * FROM (VALUES (1, 10000.0), (2, 5000.0), (3, 1000.0), (4, 500.0), (5, 250.0), (6, 200.0), (7, 100.0), (8, 50.0), (9, 25.0), (10, 10.0), (11, 5.0), (12, 2.0)) AS t(pos, T)
), dist AS (
    SELECT o.Peril, t.pos, o.k, abs(o.RP - t.T) AS d
    FROM cv3 o CROSS JOIN targets t
    WHERE o.RP IS NOT NULL AND o.Basis = 'OEP'
), chosen AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY Peril, pos ORDER BY d, k) AS rn FROM dist
    ) WHERE rn = 1
), wide AS (
    SELECT ch.Peril, ch.pos, o.L AS OEP_L, o.TCE AS OEP_TCE, o.RP AS RP, a.L AS AEP_L, a.TCE AS AEP_TCE
    FROM chosen ch
    JOIN cv3 o ON o.Peril IS NOT DISTINCT FROM ch.Peril AND o.Basis = 'OEP' AND o.k = ch.k
    JOIN cv3 a ON a.Peril IS NOT DISTINCT FROM ch.Peril AND a.Basis = 'AEP' AND a.k = ch.k
)
SELECT Peril, EPType, Loss, ReturnPeriod
FROM (
    SELECT Peril, pos, 'OEP' AS EPType, OEP_L AS Loss, RP AS ReturnPeriod FROM wide
    UNION ALL SELECT Peril, pos, 'AEP' AS EPType, AEP_L AS Loss, RP AS ReturnPeriod FROM wide
    UNION ALL SELECT Peril, pos, 'TCE-OEP' AS EPType, OEP_TCE AS Loss, RP AS ReturnPeriod FROM wide
    UNION ALL SELECT Peril, pos, 'TCE-AEP' AS EPType, AEP_TCE AS Loss, RP AS ReturnPeriod FROM wide
)
