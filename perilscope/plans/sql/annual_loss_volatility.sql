WITH loss AS (
    SELECT 'GU' AS Perspective, LobName, PeriodId, CASE WHEN isnan(Loss) THEN NULL ELSE Loss END AS Loss FROM gu_losses
    UNION ALL
    SELECT 'GR', LobName, PeriodId, CASE WHEN isnan(Loss) THEN NULL ELSE Loss END FROM gr_losses
), years AS (
    SELECT Perspective, 'Lob' AS Level, LobName, PeriodId, coalesce(sum(Loss), 0) AS L
    FROM loss WHERE PeriodId BETWEEN 1 AND 250000 GROUP BY ALL
    UNION ALL
    SELECT Perspective, 'Portfolio', NULL, PeriodId, coalesce(sum(Loss), 0)
    FROM loss WHERE PeriodId BETWEEN 1 AND 250000 GROUP BY ALL
), mean AS (
    SELECT Perspective, Level, LobName, sum(L) / 250000 AS AAL, count(*) AS n FROM years GROUP BY ALL
), spread AS (
    SELECT m.Perspective, m.Level, m.LobName, m.AAL,
           sqrt((sum((y.L - m.AAL) * (y.L - m.AAL)) + (250000 - m.n) * m.AAL * m.AAL) / 250000) AS Std
    FROM mean m JOIN years y ON y.Perspective = m.Perspective AND y.Level = m.Level AND y.LobName IS NOT DISTINCT FROM m.LobName
    GROUP BY m.Perspective, m.Level, m.LobName, m.AAL, m.n
)
SELECT Perspective, Level, LobName, AAL, Std, CASE WHEN AAL <> 0 THEN Std / AAL END AS CV FROM spread
