-- Diversification benefit: portfolio OEP against the sum of line OEPs per perspective and target.
SELECT p.Perspective, t.T AS Target, coalesce(l.s, 0) AS SumOfLines, p.Loss AS Portfolio,
       CASE WHEN coalesce(l.s, 0) = 0 THEN NULL ELSE 1 - p.Loss / l.s END AS Benefit
FROM (WITH clean AS (
    SELECT Perspective, PeriodId, EventId, date_trunc('millisecond', EventDate) AS EventDate, CASE WHEN isnan(Loss) THEN NULL ELSE Loss END AS Loss
    FROM (SELECT 'GU' AS Perspective, * FROM gu_losses UNION ALL SELECT 'GR' AS Perspective, * FROM gr_losses)
    WHERE PeriodId IS NOT NULL AND TRUE
), ev AS (
    SELECT Perspective, PeriodId, EventId, EventDate, sum(Loss) AS L FROM clean GROUP BY ALL
), per AS (
    SELECT Perspective, PeriodId, max(L) AS OEP, coalesce(sum(L), 0) AS AEP FROM ev GROUP BY ALL
), lng AS (
    SELECT Perspective, PeriodId, 'OEP' AS Basis, OEP AS L FROM per
    UNION ALL
    SELECT Perspective, PeriodId, 'AEP' AS Basis, AEP AS L FROM per
), rk AS (
    SELECT *, row_number() OVER (PARTITION BY Perspective, Basis ORDER BY L DESC NULLS LAST, PeriodId) AS k FROM lng
), cv AS (
    SELECT *, round_even(k / 250000.0, 6) AS c, round_even((k + 1) / 250000.0, 6) AS cn FROM rk
), cv2 AS (
    SELECT *, CASE WHEN c = 0 THEN NULL ELSE 1.0 / c END AS RP,
           (L - lead(L) OVER (PARTITION BY Perspective, Basis ORDER BY k)) * (c + cn) * 0.5 AS t
    FROM cv
), cv3 AS (
    SELECT *, L + RP * sum(t) OVER (PARTITION BY Perspective, Basis ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS TCE FROM cv2
), targets AS (
    SELECT * FROM (VALUES (1, 10000.0), (2, 5000.0), (3, 1000.0), (4, 500.0), (5, 250.0), (6, 200.0), (7, 100.0), (8, 50.0), (9, 25.0), (10, 10.0), (11, 5.0), (12, 2.0)) AS t(pos, T)
), dist AS (
    SELECT o.Perspective, t.pos, o.k, abs(o.RP - t.T) AS d
    FROM cv3 o CROSS JOIN targets t
    WHERE o.RP IS NOT NULL AND o.Basis = 'OEP'
), chosen AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY Perspective, pos ORDER BY d, k) AS rn FROM dist
    ) WHERE rn = 1
), wide AS (
    SELECT ch.Perspective, ch.pos, o.L AS OEP_L, o.TCE AS OEP_TCE, o.RP AS RP, a.L AS AEP_L, a.TCE AS AEP_TCE
    FROM chosen ch
    JOIN cv3 o ON o.Perspective IS NOT DISTINCT FROM ch.Perspective AND o.Basis = 'OEP' AND o.k = ch.k
    JOIN cv3 a ON a.Perspective IS NOT DISTINCT FROM ch.Perspective AND a.Basis = 'AEP' AND a.k = ch.k
)
SELECT Perspective, pos, EPType, Loss, ReturnPeriod
FROM (
    SELECT Perspective, pos, 'OEP' AS EPType, OEP_L AS Loss, RP AS ReturnPeriod FROM wide
)
) p
LEFT JOIN (SELECT Perspective, pos, sum(Loss) AS s FROM (WITH clean AS (
    SELECT Perspective, LobName, PeriodId, EventId, date_trunc('millisecond', EventDate) AS EventDate, CASE WHEN isnan(Loss) THEN NULL ELSE Loss END AS Loss
    FROM (SELECT 'GU' AS Perspective, * FROM gu_losses UNION ALL SELECT 'GR' AS Perspective, * FROM gr_losses)
    WHERE PeriodId IS NOT NULL AND LobName IN ('AGR', 'AUTO', 'COM', 'IND', 'SPER', 'FRST', 'GLH')
), ev AS (
    SELECT Perspective, LobName, PeriodId, EventId, EventDate, sum(Loss) AS L FROM clean GROUP BY ALL
), per AS (
    SELECT Perspective, LobName, PeriodId, max(L) AS OEP, coalesce(sum(L), 0) AS AEP FROM ev GROUP BY ALL
), lng AS (
    SELECT Perspective, LobName, PeriodId, 'OEP' AS Basis, OEP AS L FROM per
    UNION ALL
    SELECT Perspective, LobName, PeriodId, 'AEP' AS Basis, AEP AS L FROM per
), rk AS (
    SELECT *, row_number() OVER (PARTITION BY Perspective, LobName, Basis ORDER BY L DESC NULLS LAST, PeriodId) AS k FROM lng
), cv AS (
    SELECT *, round_even(k / 250000.0, 6) AS c, round_even((k + 1) / 250000.0, 6) AS cn FROM rk
), cv2 AS (
    SELECT *, CASE WHEN c = 0 THEN NULL ELSE 1.0 / c END AS RP,
           (L - lead(L) OVER (PARTITION BY Perspective, LobName, Basis ORDER BY k)) * (c + cn) * 0.5 AS t
    FROM cv
), cv3 AS (
    SELECT *, L + RP * sum(t) OVER (PARTITION BY Perspective, LobName, Basis ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS TCE FROM cv2
), targets AS (
    SELECT * FROM (VALUES (1, 10000.0), (2, 5000.0), (3, 1000.0), (4, 500.0), (5, 250.0), (6, 200.0), (7, 100.0), (8, 50.0), (9, 25.0), (10, 10.0), (11, 5.0), (12, 2.0)) AS t(pos, T)
), dist AS (
    SELECT o.Perspective, o.LobName, t.pos, o.k, abs(o.RP - t.T) AS d
    FROM cv3 o CROSS JOIN targets t
    WHERE o.RP IS NOT NULL AND o.Basis = 'OEP'
), chosen AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY Perspective, LobName, pos ORDER BY d, k) AS rn FROM dist
    ) WHERE rn = 1
), wide AS (
    SELECT ch.Perspective, ch.LobName, ch.pos, o.L AS OEP_L, o.TCE AS OEP_TCE, o.RP AS RP, a.L AS AEP_L, a.TCE AS AEP_TCE
    FROM chosen ch
    JOIN cv3 o ON o.Perspective IS NOT DISTINCT FROM ch.Perspective AND o.LobName IS NOT DISTINCT FROM ch.LobName AND o.Basis = 'OEP' AND o.k = ch.k
    JOIN cv3 a ON a.Perspective IS NOT DISTINCT FROM ch.Perspective AND a.LobName IS NOT DISTINCT FROM ch.LobName AND a.Basis = 'AEP' AND a.k = ch.k
)
SELECT Perspective, LobName, pos, EPType, Loss, ReturnPeriod
FROM (
    SELECT Perspective, LobName, pos, 'OEP' AS EPType, OEP_L AS Loss, RP AS ReturnPeriod FROM wide
)
) GROUP BY ALL) l ON l.Perspective = p.Perspective AND l.pos = p.pos
JOIN (VALUES (1, 10000.0), (2, 5000.0), (3, 1000.0), (4, 500.0), (5, 250.0), (6, 200.0), (7, 100.0), (8, 50.0), (9, 25.0), (10, 10.0), (11, 5.0), (12, 2.0)) AS t(pos, T) ON t.pos = p.pos
