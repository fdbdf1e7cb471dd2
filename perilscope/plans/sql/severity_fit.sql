-- Lognormal maximum-likelihood fit of each line's positive event losses.
WITH ev AS (
    SELECT LobName, sum(CASE WHEN isnan(Loss) THEN NULL ELSE Loss END) AS L
    FROM gu_losses WHERE PeriodId IS NOT NULL AND LobName IN ('AGR', 'AUTO', 'COM', 'IND', 'SPER', 'FRST', 'GLH')
    GROUP BY LobName, EventId, PeriodId, date_trunc('millisecond', EventDate)
)
SELECT LobName, count(*) AS Events, avg(ln(L)) AS Mu, sqrt(var_pop(ln(L))) AS Sigma
FROM ev WHERE L > 0 GROUP BY LobName HAVING count(*) >= 2
