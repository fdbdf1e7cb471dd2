-- Portfolio event losses in descending order with the step from the previous one.
WITH ev AS (
    SELECT EventId, PeriodId, date_trunc('millisecond', EventDate) AS EventDate, sum(CASE WHEN isnan(Loss) THEN NULL ELSE Loss END) AS Loss
    FROM gu_losses WHERE PeriodId IS NOT NULL GROUP BY ALL
), o AS (
    SELECT row_number() OVER (ORDER BY Loss DESC, EventId, PeriodId, EventDate) AS Position, * FROM ev WHERE Loss IS NOT NULL
)
SELECT Position, EventId, PeriodId, EventDate, Loss, coalesce(Loss - lag(Loss) OVER (ORDER BY Position), 0) AS Step FROM o
