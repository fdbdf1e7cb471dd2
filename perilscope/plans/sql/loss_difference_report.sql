-- Outside and ground-up losses side by side per PLT key, beyond one unit marked.
WITH l AS (
    SELECT LobName, LobId, EventId, PeriodId, Weight, date_trunc('millisecond', EventDate) AS EventDate,
           date_trunc('millisecond', LossDate) AS LossDate, Region, Peril, sum(CAST(CAST(Loss AS VARCHAR) AS DECIMAL(38, 10))) AS Loss_file1
    FROM (SELECT DISTINCT * FROM ext_event_losses) GROUP BY ALL
), r AS (
    SELECT LobName, LobId, EventId, PeriodId, Weight, date_trunc('millisecond', EventDate) AS EventDate,
           date_trunc('millisecond', LossDate) AS LossDate, Region, Peril, sum(CAST(CAST(CASE WHEN isnan(Loss) THEN NULL ELSE Loss END AS VARCHAR) AS DECIMAL(38, 10))) AS Loss_file2
    FROM gu_losses GROUP BY ALL
), j AS (
    SELECT coalesce(l.LobName, r.LobName) AS LobName, coalesce(l.LobId, r.LobId) AS LobId, coalesce(l.EventId, r.EventId) AS EventId,
           coalesce(l.PeriodId, r.PeriodId) AS PeriodId, coalesce(l.Weight, r.Weight) AS Weight,
           coalesce(l.EventDate, r.EventDate) AS EventDate, coalesce(l.LossDate, r.LossDate) AS LossDate,
           coalesce(l.Region, r.Region) AS Region, coalesce(l.Peril, r.Peril) AS Peril, l.Loss_file1, r.Loss_file2,
           l.EventId IS NOT NULL AS hl, r.EventId IS NOT NULL AS hr
    FROM l FULL JOIN r ON l.LobName IS NOT DISTINCT FROM r.LobName AND l.LobId IS NOT DISTINCT FROM r.LobId
        AND l.EventId IS NOT DISTINCT FROM r.EventId AND l.PeriodId IS NOT DISTINCT FROM r.PeriodId
        AND l.Weight IS NOT DISTINCT FROM r.Weight AND l.EventDate IS NOT DISTINCT FROM r.EventDate
        AND l.LossDate IS NOT DISTINCT FROM r.LossDate AND l.Region IS NOT DISTINCT FROM r.Region AND l.Peril IS NOT DISTINCT FROM r.Peril
)
SELECT LobName, LobId, EventId, PeriodId, Weight, EventDate, LossDate, Region, Peril,
       CAST(Loss_file1 AS DOUBLE) AS Loss_file1, CAST(Loss_file2 AS DOUBLE) AS Loss_file2,
       CAST(CASE WHEN hl AND hr THEN Loss_file1 - Loss_file2 END AS DOUBLE) AS Loss_Difference,
       CASE WHEN NOT hr THEN 'left_only' WHEN NOT hl THEN 'right_only'
            WHEN Loss_file1 - Loss_file2 > 1 THEN 'over' WHEN Loss_file1 - Loss_file2 < -1 THEN 'under' ELSE 'within' END AS Status
FROM j
