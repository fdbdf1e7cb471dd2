-- Event losses per decade band.
WITH ev AS (
    SELECT sum(CASE WHEN isnan(Loss) THEN NULL ELSE Loss END) AS L
    FROM gu_losses WHERE PeriodId IS NOT NULL
    GROUP BY EventId, PeriodId, date_trunc('millisecond', EventDate)
)
SELECT CASE WHEN L < 0 THEN 'negative' WHEN L < 1e3 THEN '0-1e3' WHEN L < 1e4 THEN '1e3-1e4' WHEN L < 1e5 THEN '1e4-1e5'
            WHEN L < 1e6 THEN '1e5-1e6' WHEN L < 1e7 THEN '1e6-1e7' ELSE '1e7+' END AS Band,
       count(*) AS Events, sum(L) AS Loss, max(L) AS MaxLoss
FROM ev WHERE L IS NOT NULL GROUP BY 1
