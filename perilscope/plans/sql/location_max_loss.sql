-- Largest event loss per location and the event causing it.
WITH ev AS (
    SELECT LocationName, EventId, PeriodId, date_trunc('millisecond', EventDate) AS EventDate,
           sum(CASE WHEN isnan(Loss) THEN NULL ELSE Loss END) AS L
    FROM gu_losses WHERE PeriodId IS NOT NULL GROUP BY ALL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY LocationName ORDER BY L DESC, EventId, PeriodId, EventDate) AS rn
    FROM ev WHERE L IS NOT NULL
)
SELECT LocationName, L AS MaxLoss, EventId, PeriodId, EventDate FROM r WHERE rn = 1
