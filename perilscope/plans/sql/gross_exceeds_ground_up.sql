-- Location-event keys where gross loss exceeds ground-up or has no ground-up partner.
WITH g AS (
    SELECT PeriodId, EventId, date_trunc('millisecond', EventDate) AS EventDate, LobName, LocationName,
           sum(CAST(CAST(CASE WHEN isnan(Loss) THEN NULL ELSE Loss END AS VARCHAR) AS DECIMAL(38, 10))) AS GR
    FROM gr_losses GROUP BY ALL
), u AS (
    SELECT PeriodId, EventId, date_trunc('millisecond', EventDate) AS EventDate, LobName, LocationName,
           sum(CAST(CAST(CASE WHEN isnan(Loss) THEN NULL ELSE Loss END AS VARCHAR) AS DECIMAL(38, 10))) AS GU
    FROM gu_losses GROUP BY ALL
)
SELECT g.PeriodId, g.EventId, g.EventDate, g.LobName, g.LocationName, CAST(u.GU AS DOUBLE) AS GU, CAST(g.GR AS DOUBLE) AS GR
FROM g LEFT JOIN u ON g.PeriodId IS NOT DISTINCT FROM u.PeriodId AND g.EventId = u.EventId AND g.EventDate = u.EventDate
    AND g.LobName IS NOT DISTINCT FROM u.LobName AND g.LocationName IS NOT DISTINCT FROM u.LocationName
WHERE (u.GU IS NULL AND g.GR IS NOT NULL) OR g.GR > u.GU + 0.005
