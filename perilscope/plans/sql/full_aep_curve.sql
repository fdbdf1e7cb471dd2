-- Complete ground-up AEP curve per line with rate, return period and tail terms.
WITH ev AS (
    SELECT LobName, PeriodId, EventId, sum(CASE WHEN isnan(Loss) THEN NULL ELSE Loss END) AS L
    FROM gu_losses WHERE PeriodId IS NOT NULL AND LobName IN ('AGR', 'AUTO', 'COM', 'IND', 'SPER', 'FRST', 'GLH') GROUP BY ALL
), per AS (
    SELECT LobName, PeriodId, coalesce(sum(L), 0) AS L FROM ev GROUP BY ALL
), rk AS (
    SELECT *, row_number() OVER (PARTITION BY LobName ORDER BY L DESC NULLS LAST, PeriodId) AS k FROM per
), cv AS (
    SELECT *, k * (1 / 250000.0) AS cumrate, (k + 1) * (1 / 250000.0) AS cn FROM rk
), cv2 AS (
    SELECT *, 1.0 / cumrate AS RPs, (L - lead(L) OVER (PARTITION BY LobName ORDER BY k)) * (cumrate + cn) * 0.5 AS t FROM cv
), cv3 AS (
    SELECT *, round_even(RPs * sum(t) OVER (PARTITION BY LobName ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 6) AS t2 FROM cv2
)
SELECT LobName, CAST(k AS BIGINT) AS Rank, PeriodId, L AS S_Sum_Loss, 1 / 250000.0 AS rate, cumrate, RPs,
       t AS TCE_AEP_1, t2 AS TCE_AEP_2, t2 + L AS TCE_AEP_Final
FROM cv3
