-- Manifest of the report run: rows and totals of each of the 12 slices.
WITH b AS (
    SELECT Perspective, PeriodId, EventId, date_trunc('millisecond', EventDate) AS EventDate, date_trunc('millisecond', LossDate) AS LossDate,
           CASE WHEN isnan(Loss) THEN NULL ELSE Loss END AS Loss, Region, Peril, Weight, LobId, LobName, LocationName
    FROM (SELECT 'GU' AS Perspective, * FROM gu_losses UNION ALL SELECT 'GR' AS Perspective, * FROM gr_losses)
), country AS (
    SELECT split_part(LocationName, '_', 1) AS Country FROM b GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
), s AS (
    SELECT 'EP' AS Product, 'Lob' AS Level, Perspective, 48 * count(DISTINCT LobName) AS RowCount, CAST(NULL AS DOUBLE) AS TotalLoss
    FROM b WHERE PeriodId IS NOT NULL AND LobName IN ('AGR', 'AUTO', 'COM', 'IND', 'SPER', 'FRST', 'GLH') GROUP BY Perspective
    UNION ALL
    SELECT 'EP', 'Portfolio', Perspective, 48, NULL FROM b WHERE PeriodId IS NOT NULL GROUP BY Perspective
    UNION ALL
    SELECT 'PLT', 'Lob', Perspective, count(*), sum(L) FROM (
        SELECT Perspective, sum(Loss) AS L FROM b GROUP BY Perspective, PeriodId, EventId, EventDate, LossDate, Region, Peril, Weight, LobId, LobName
    ) GROUP BY Perspective
    UNION ALL
    SELECT 'PLT', 'Portfolio', Perspective, count(*), sum(L) FROM (
        SELECT Perspective, sum(Loss) AS L FROM b GROUP BY Perspective, PeriodId, EventId, EventDate, LossDate, Region, Peril, Weight
    ) GROUP BY Perspective
    UNION ALL
    SELECT 'STATS', 'Lob', Perspective, count(*), sum(a) FROM (
        SELECT Perspective, coalesce(sum(Loss), 0) / 250000.0 AS a FROM b GROUP BY Perspective, LobName
    ) GROUP BY Perspective
    UNION ALL
    SELECT 'STATS', 'Portfolio', Perspective, 1, coalesce(sum(Loss), 0) / 250000.0 FROM b GROUP BY Perspective
)
SELECT Product, Level, Perspective, CAST(RowCount AS BIGINT) AS RowCount, TotalLoss, (SELECT Country FROM country) AS Country FROM s
