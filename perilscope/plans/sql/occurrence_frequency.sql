-- Periods by number of event occurrences (zero included) and the mean occurrence rate.
WITH occ AS (
    SELECT DISTINCT PeriodId, EventId, date_trunc('millisecond', EventDate) AS EventDate FROM gu_losses WHERE PeriodId IS NOT NULL
), per AS (
    SELECT PeriodId, count(*) AS n FROM occ GROUP BY PeriodId
), dist AS (
    SELECT n AS Occurrences, count(*) AS Periods FROM per WHERE PeriodId BETWEEN 1 AND 250000 GROUP BY n
    UNION ALL
    SELECT 0, 250000 - (SELECT count(*) FROM per WHERE PeriodId BETWEEN 1 AND 250000)
)
SELECT Occurrences, Periods, (SELECT count(*) FROM occ) / 250000.0 AS MeanRate FROM dist WHERE Periods > 0
