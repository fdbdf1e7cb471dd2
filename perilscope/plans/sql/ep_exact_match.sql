-- Ground-up EP rows whose return period equals a target at 8 decimals, by line and for the portfolio.
WITH clean AS (
    SELECT Level, LobName, PeriodId, EventId, CASE WHEN isnan(Loss) THEN NULL ELSE Loss END AS Loss
    FROM (SELECT 'Lob' AS Level, LobName, PeriodId, EventId, Loss FROM gu_losses WHERE LobName IN ('AGR', 'AUTO', 'COM', 'IND', 'SPER', 'FRST', 'GLH') UNION ALL SELECT 'Portfolio' AS Level, CAST(NULL AS VARCHAR) AS LobName, PeriodId, EventId, Loss FROM gu_losses)
    WHERE PeriodId IS NOT NULL AND TRUE
), ev AS (
    SELECT Level, LobName, PeriodId, EventId, sum(Loss) AS L FROM clean GROUP BY ALL
), per AS (
    SELECT Level, LobName, PeriodId, max(L) AS OEP, coalesce(sum(L), 0) AS AEP FROM ev GROUP BY ALL
), lng AS (
    SELECT Level, LobName, PeriodId, 'OEP' AS Basis, OEP AS L FROM per
    UNION ALL
    SELECT Level, LobName, PeriodId, 'AEP' AS Basis, AEP AS L FROM per
), rk AS (
    SELECT *, row_number() OVER (PARTITION BY Level, LobName, Basis ORDER BY L DESC NULLS LAST, PeriodId) AS k FROM lng
), cv AS (
    SELECT *, k / 250000.0 AS c, (k + 1) / 250000.0 AS cn FROM rk
), cv2 AS (
    SELECT *, CASE WHEN c = 0 THEN NULL ELSE 1.0 / c END AS RP,
           (L - lead(L) OVER (PARTITION BY Level, LobName, Basis ORDER BY k)) * (c + cn) * 0.5 AS t
    FROM cv
), cv3 AS (
    SELECT *, L + RP * sum(t) OVER (PARTITION BY Level, LobName, Basis ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS TCE FROM cv2
), targets AS (
    SELECT * FROM (VALUES (1, 10000.0), (2, 5000.0), (3, 1000.0), (4, 500.0), (5, 250.0), (6, 200.0), (7, 100.0), (8, 50.0), (9, 25.0), (10, 10.0), (11, 5.0), (12, 2.0)) AS t(pos, T)
), hits AS (
    SELECT Level, LobName, k, Basis, L, TCE, RP FROM cv3
    WHERE round(RP, 8) IN (10000, 5000, 1000, 500, 250, 200, 100, 50, 25, 10, 5, 2)
), wide AS (
    SELECT o.Level, o.LobName, o.k, o.RP, o.L AS OEP_L, o.TCE AS OEP_TCE, a.L AS AEP_L, a.TCE AS AEP_TCE
    FROM hits o JOIN hits a ON o.Level = a.Level AND o.LobName IS NOT DISTINCT FROM a.LobName AND o.k = a.k
    WHERE o.Basis = 'OEP' AND a.Basis = 'AEP'
)
SELECT Level, EPType, Loss, ReturnPeriod, CAST(CASE LobName WHEN 'AGR' THEN 1 WHEN 'AUTO' THEN 2 WHEN 'COM' THEN 3 WHEN 'IND' THEN 4 WHEN 'SPER' THEN 5 WHEN 'FRST' THEN 6 WHEN 'GLH' THEN 7 END AS DECIMAL(38, 0)) AS LobId, LobName FROM (
    SELECT Level, LobName, 'OEP' AS EPType, OEP_L AS Loss, RP AS ReturnPeriod FROM wide
    UNION ALL SELECT Level, LobName, 'AEP', AEP_L, RP FROM wide
    UNION ALL SELECT Level, LobName, 'TCE-OEP', OEP_TCE, RP FROM wide
    UNION ALL SELECT Level, LobName, 'TCE-AEP', AEP_TCE, RP FROM wide
)
