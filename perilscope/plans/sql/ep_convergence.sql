-- Portfolio AEP at 1000, 250 and 100 years as samples are added one by one.
WITH per AS (
    SELECT PeriodId, coalesce(sum(CASE WHEN isnan(Loss) THEN NULL ELSE Loss END), 0) AS L
    FROM gu_losses WHERE PeriodId BETWEEN 1 AND 250000 GROUP BY PeriodId
), runs AS (
    SELECT s.Samples, p.PeriodId, p.L FROM per p JOIN range(1, 6) s(Samples) ON p.PeriodId <= s.Samples * 50000
), rk AS (
    SELECT *, row_number() OVER (PARTITION BY Samples ORDER BY L DESC NULLS LAST, PeriodId) AS k FROM runs
), cv AS (
    SELECT *, CASE WHEN round_even(k / (Samples * 50000.0), 6) = 0 THEN NULL ELSE 1.0 / round_even(k / (Samples * 50000.0), 6) END AS RP FROM rk
), targets AS (
    SELECT * FROM (VALUES (1000.0), (250.0), (100.0)) t(T)
), pick AS (
    SELECT * FROM (
        SELECT c.Samples, t.T, c.L, c.RP, row_number() OVER (PARTITION BY c.Samples, t.T ORDER BY abs(c.RP - t.T), c.k) AS rn
        FROM cv c CROSS JOIN targets t WHERE c.RP IS NOT NULL
    ) WHERE rn = 1
)
SELECT CAST(Samples AS INTEGER) AS Samples, T AS Target, L AS Loss, RP AS ReturnPeriod,
       CASE WHEN lag(L) OVER (PARTITION BY T ORDER BY Samples) IS NULL OR lag(L) OVER (PARTITION BY T ORDER BY Samples) = 0 THEN NULL
            ELSE L / lag(L) OVER (PARTITION BY T ORDER BY Samples) - 1 END AS Change
FROM pick
