-- Event and period pairs whose rows carry two or more event dates.
SELECT EventId, PeriodId, count(DISTINCT date_trunc('millisecond', EventDate)) AS DateCount,
       min(date_trunc('millisecond', EventDate)) AS FirstDate, max(date_trunc('millisecond', EventDate)) AS LastDate,
       count(*) AS Rows, sum(CASE WHEN isnan(Loss) THEN NULL ELSE Loss END) AS Loss
FROM gu_losses WHERE PeriodId IS NOT NULL
GROUP BY EventId, PeriodId
HAVING count(DISTINCT date_trunc('millisecond', EventDate)) >= 2
