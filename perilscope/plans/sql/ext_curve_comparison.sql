-- Return period of each outside period maximum, and of the own maximum nearest to it (the larger of two).
WITH outside AS (
    SELECT PeriodId, max(L) AS L FROM (
        SELECT EventId, PeriodId, date_trunc('millisecond', EventDate) AS d, round(sum(CASE WHEN isnan(Loss) THEN NULL ELSE CAST(CAST(Loss AS VARCHAR) AS DECIMAL(38, 10)) END), 2) AS L
        FROM (SELECT DISTINCT * FROM ext_event_losses) GROUP BY ALL) GROUP BY PeriodId HAVING max(L) IS NOT NULL
), own AS (
    SELECT PeriodId, max(L) AS L FROM (
        SELECT EventId, PeriodId, date_trunc('millisecond', EventDate) AS d, round(sum(CASE WHEN isnan(Loss) THEN NULL ELSE CAST(CAST(Loss AS VARCHAR) AS DECIMAL(38, 10)) END), 2) AS L
        FROM gu_losses WHERE PeriodId IS NOT NULL GROUP BY ALL) GROUP BY PeriodId HAVING max(L) IS NOT NULL
), o AS (SELECT *, 250000.0 / rank() OVER (ORDER BY L DESC) AS rp FROM outside),
w AS (SELECT L, min(rp) AS rp FROM (SELECT L, 250000.0 / rank() OVER (ORDER BY L DESC) AS rp FROM own) GROUP BY L),
near AS (
    SELECT o.PeriodId, arg_min(struct_pack(L := w.L, rp := w.rp), struct_pack(d := abs(w.L - o.L), s := -w.L)) AS m FROM o, w GROUP BY o.PeriodId
)
SELECT o.PeriodId, CAST(o.L AS DECIMAL(38, 2)) AS OutsideLoss, o.rp AS OutsideReturnPeriod, CAST(near.m.L AS DECIMAL(38, 2)) AS OwnLoss, near.m.rp AS OwnReturnPeriod
FROM o LEFT JOIN near ON near.PeriodId IS NOT DISTINCT FROM o.PeriodId
