-- Occurrences, largest event loss and total loss per perspective, line and period.
WITH ev AS (
    SELECT Perspective, LobName, PeriodId, EventId, date_trunc('millisecond', EventDate) AS EventDate,
           sum(CASE WHEN isnan(Loss) THEN NULL ELSE Loss END) AS L
    FROM (SELECT 'GU' AS Perspective, * FROM gu_losses UNION ALL SELECT 'GR' AS Perspective, * FROM gr_losses)
    WHERE PeriodId IS NOT NULL
    GROUP BY ALL
)
SELECT Perspective, LobName, PeriodId, count(*) AS EventCount, max(L) AS MaxEventLoss, sum(L) AS TotalLoss
FROM ev GROUP BY Perspective, LobName, PeriodId
