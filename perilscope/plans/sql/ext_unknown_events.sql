-- Outside events that the ground-up losses do not contain.
SELECT EventId, count(*) AS Rows, sum(Loss) AS Loss, count(DISTINCT PeriodId) AS Periods
FROM ext_event_losses
WHERE EventId NOT IN (SELECT EventId FROM gu_losses WHERE EventId IS NOT NULL)
GROUP BY EventId
