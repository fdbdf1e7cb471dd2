-- Gross losses to single locations from the largest, with the yearly cost of what exceeds each of them.
WITH risk AS (
    SELECT LocationName, EventId, PeriodId, date_trunc('millisecond', EventDate) AS EventDate, sum(CASE WHEN isnan(Loss) THEN NULL ELSE Loss END) AS Loss
    FROM gr_losses WHERE PeriodId IS NOT NULL GROUP BY ALL
), rk AS (
    SELECT *, row_number() OVER w AS k, lead(Loss) OVER w AS after FROM risk WHERE Loss > 0
    WINDOW w AS (ORDER BY Loss DESC, LocationName, EventId, PeriodId, EventDate)
)
SELECT k AS "Rank", LocationName, EventId, PeriodId, EventDate, Loss, k / 250000.0 AS Frequency,
       coalesce(sum((Loss - after) * k / 250000.0) OVER (ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ExcessCost
FROM rk
