-- Total loss kept by each report level, per perspective.
WITH b AS (
    SELECT Perspective, PeriodId, EventId, date_trunc('millisecond', EventDate) AS EventDate, date_trunc('millisecond', LossDate) AS LossDate,
           CASE WHEN isnan(Loss) THEN NULL ELSE Loss END AS Loss, Region, Peril, Weight, LobId, LobName
    FROM (SELECT 'GU' AS Perspective, * FROM gu_losses UNION ALL SELECT 'GR' AS Perspective, * FROM gr_losses)
), i AS (
    SELECT Perspective, coalesce(sum(Loss), 0) AS InputLoss FROM b GROUP BY Perspective
), pl AS (
    SELECT Perspective, coalesce(sum(L), 0) AS PltLobLoss FROM (
        SELECT Perspective, sum(Loss) AS L FROM b GROUP BY Perspective, PeriodId, EventId, EventDate, LossDate, Region, Peril, Weight, LobId, LobName
    ) GROUP BY Perspective
), pp AS (
    SELECT Perspective, coalesce(sum(L), 0) AS PltPortfolioLoss FROM (
        SELECT Perspective, sum(Loss) AS L FROM b GROUP BY Perspective, PeriodId, EventId, EventDate, LossDate, Region, Peril, Weight
    ) GROUP BY Perspective
), la AS (
    SELECT Perspective, sum(a) * 250000.0 AS LobAalLoss FROM (
        SELECT Perspective, coalesce(sum(Loss), 0) / 250000.0 AS a FROM b GROUP BY Perspective, LobName
    ) GROUP BY Perspective
)
SELECT i.Perspective, InputLoss, PltLobLoss, PltPortfolioLoss, LobAalLoss, InputLoss / 250000.0 * 250000.0 AS PortfolioAalLoss,
       abs(PltLobLoss - InputLoss) <= 1e-6 * greatest(abs(InputLoss), 1) AND abs(PltPortfolioLoss - InputLoss) <= 1e-6 * greatest(abs(InputLoss), 1)
       AND abs(LobAalLoss - InputLoss) <= 1e-6 * greatest(abs(InputLoss), 1) AS Balanced
FROM i JOIN pl USING (Perspective) JOIN pp USING (Perspective) JOIN la USING (Perspective)
