-- The 100 largest ground-up event occurrences.
WITH ev AS (
    SELECT EventId, PeriodId, date_trunc('millisecond', EventDate) AS EventDate,
           sum(CASE WHEN isnan(Loss) THEN NULL ELSE Loss END) AS Loss
    FROM gu_losses WHERE PeriodId IS NOT NULL GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY Loss DESC, EventId, PeriodId, EventDate) AS INTEGER) AS Position,
       EventId, PeriodId, EventDate, Loss
FROM ev WHERE Loss IS NOT NULL
ORDER BY Loss DESC, EventId, PeriodId, EventDate
LIMIT 100
