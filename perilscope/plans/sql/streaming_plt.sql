-- Ground-up line PLT as the stream leaves it once every row is processed.
SELECT CAST(PeriodId AS DECIMAL(38, 0)) AS PeriodId, CAST(EventId AS DECIMAL(38, 0)) AS EventId,
       EventDate, LossDate, sum(Loss) AS Loss, Region, Peril, Weight, CAST(LobId AS DECIMAL(38, 0)) AS LobId, LobName
FROM (
    SELECT PeriodId, EventId, date_trunc('millisecond', EventDate) AS EventDate,
           date_trunc('millisecond', LossDate) AS LossDate, CASE WHEN isnan(Loss) THEN NULL ELSE Loss END AS Loss,
           Region, Peril, Weight, LobId, LobName
    FROM gu_losses
)
GROUP BY PeriodId, EventId, EventDate, LossDate, Region, Peril, Weight, LobId, LobName
