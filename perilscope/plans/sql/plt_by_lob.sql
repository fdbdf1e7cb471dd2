-- Line PLT: one row per nine-key occurrence and perspective.
SELECT Perspective, CAST(PeriodId AS DECIMAL(38, 0)) AS PeriodId, CAST(EventId AS DECIMAL(38, 0)) AS EventId,
       EventDate, LossDate, sum(Loss) AS Loss, Region, Peril, Weight, CAST(LobId AS DECIMAL(38, 0)) AS LobId, LobName
FROM (
    SELECT Perspective, PeriodId, EventId, date_trunc('millisecond', EventDate) AS EventDate,
           date_trunc('millisecond', LossDate) AS LossDate, CASE WHEN isnan(Loss) THEN NULL ELSE Loss END AS Loss,
           Region, Peril, Weight, LobId, LobName
    FROM (SELECT 'GU' AS Perspective, * FROM gu_losses UNION ALL SELECT 'GR' AS Perspective, * FROM gr_losses)
)
GROUP BY Perspective, PeriodId, EventId, EventDate, LossDate, Region, Peril, Weight, LobId, LobName
