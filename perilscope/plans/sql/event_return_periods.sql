-- The largest event of each period, ranked on the portfolio OEP curve, with its return period.
WITH ev AS (
    SELECT PeriodId, EventId, date_trunc('millisecond', EventDate) AS EventDate, sum(CASE WHEN isnan(Loss) THEN NULL ELSE Loss END) AS L
    FROM gu_losses WHERE PeriodId IS NOT NULL GROUP BY ALL
), top AS (
    SELECT PeriodId, EventId, EventDate, L,
           row_number() OVER (PARTITION BY PeriodId ORDER BY L DESC NULLS LAST, EventId, EventDate) AS rn
    FROM ev
), per AS (
    SELECT PeriodId, CASE WHEN L IS NULL THEN NULL ELSE EventId END AS EventId,
           CASE WHEN L IS NULL THEN NULL ELSE EventDate END AS EventDate, L FROM top WHERE rn = 1
), rk AS (
    SELECT *, row_number() OVER (ORDER BY L DESC NULLS LAST, PeriodId) AS k FROM per
)
SELECT CAST(k AS BIGINT) AS Rank, PeriodId, EventId, EventDate, L AS Loss,
       CASE WHEN round_even(k / 250000.0, 6) = 0 THEN NULL ELSE 1.0 / round_even(k / 250000.0, 6) END AS ReturnPeriod
FROM rk
