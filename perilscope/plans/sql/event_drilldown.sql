-- Event 9431207 by period, dates and line.
SELECT PeriodId, date_trunc('millisecond', EventDate) AS EventDate, date_trunc('millisecond', LossDate) AS LossDate,
       LobName, sum(CASE WHEN isnan(Loss) THEN NULL ELSE Loss END) AS Loss, count(*) AS Rows
FROM gu_losses WHERE EventId = 9431207 GROUP BY ALL
