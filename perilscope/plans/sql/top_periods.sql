-- The 100 periods with the largest total ground-up loss.
WITH ev AS (
    SELECT PeriodId, EventId, date_trunc('millisecond', EventDate) AS EventDate,
           sum(CASE WHEN isnan(Loss) THEN NULL ELSE Loss END) AS L
    FROM gu_losses WHERE PeriodId IS NOT NULL GROUP BY ALL
), per AS (
    SELECT PeriodId, sum(L) AS TotalLoss, max(L) AS MaxEventLoss, count(DISTINCT EventId) AS Events
    FROM ev GROUP BY PeriodId
)
SELECT CAST(row_number() OVER (ORDER BY TotalLoss DESC, PeriodId) AS INTEGER) AS Position, PeriodId, TotalLoss, MaxEventLoss, Events
FROM per WHERE TotalLoss IS NOT NULL
ORDER BY TotalLoss DESC, PeriodId
LIMIT 100
