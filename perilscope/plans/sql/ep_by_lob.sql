-- EP table per perspective and line, brute force: every curve row is compared with every target.
WITH base AS (
    SELECT 'GU' AS Perspective, PeriodId, EventId, EventDate, Loss, LobName FROM gu_losses
    UNION ALL
    SELECT 'GR' AS Perspective, PeriodId, EventId, EventDate, Loss, LobName FROM gr_losses
), clean AS (
    SELECT Perspective, LobName, PeriodId, EventId, date_trunc('millisecond', EventDate) AS EventDate,
           CASE WHEN isnan(Loss) THEN NULL ELSE Loss END AS Loss
    FROM base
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
    SELECT *, L + RP * sum(t) OVER (PARTITION BY Perspective, LobName, Basis ORDER BY k
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS TCE
    FROM cv2
), targets AS (
    SELECT * FROM (VALUES (1, 10000.0), (2, 5000.0), (3, 1000.0), (4, 500.0), (5, 250.0), (6, 200.0),
                          (7, 100.0), (8, 50.0), (9, 25.0), (10, 10.0), (11, 5.0), (12, 2.0)) AS t(pos, T)
), pick AS (
    SELECT o.Perspective, o.LobName, t.pos, arg_min(o.k, abs(o.RP - t.T) * 1e9 + o.k * 0) AS k0,
           min(abs(o.RP - t.T)) AS d
    FROM cv3 o CROSS JOIN targets t
    WHERE o.Basis = 'OEP' AND o.RP IS NOT NULL
    GROUP BY ALL
), chosen AS (
    SELECT p.Perspective, p.LobName, p.pos, min(o.k) AS k
    FROM pick p JOIN cv3 o ON o.Perspective = p.Perspective AND o.LobName = p.LobName AND o.Basis = 'OEP'
    JOIN targets t ON t.pos = p.pos
    WHERE abs(o.RP - t.T) = p.d
    GROUP BY ALL
), wide AS (
    SELECT ch.Perspective, ch.LobName, ch.pos, o.L AS OEP_L, o.TCE AS OEP_TCE, o.RP AS RP, a.L AS AEP_L, a.TCE AS AEP_TCE
    FROM chosen ch
    JOIN cv3 o ON o.Perspective = ch.Perspective AND o.LobName = ch.LobName AND o.Basis = 'OEP' AND o.k = ch.k
    JOIN cv3 a ON a.Perspective = ch.Perspective AND a.LobName = ch.LobName AND a.Basis = 'AEP' AND a.k = ch.k
)
SELECT Perspective, EPType, Loss, ReturnPeriod,
       CAST(CASE LobName WHEN 'AGR' THEN 1 WHEN 'AUTO' THEN 2 WHEN 'COM' THEN 3 WHEN 'IND' THEN 4
                         WHEN 'SPER' THEN 5 WHEN 'FRST' THEN 6 WHEN 'GLH' THEN 7 END AS DECIMAL(38, 0)) AS LobId,
       LobName
FROM (
    SELECT Perspective, LobName, pos, 'OEP' AS EPType, OEP_L AS Loss, RP AS ReturnPeriod FROM wide
    UNION ALL SELECT Perspective, LobName, pos, 'AEP', AEP_L, RP FROM wide
    UNION ALL SELECT Perspective, LobName, pos, 'TCE-OEP', OEP_TCE, RP FROM wide
    UNION ALL SELECT Perspective, LobName, pos, 'TCE-AEP', AEP_TCE, RP FROM wide
)
