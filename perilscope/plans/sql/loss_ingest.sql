-- Both loss tables with NaN as null, ms dates and the first broken rule per row.
SELECT Perspective, PeriodId, EventId, date_trunc('millisecond', EventDate) AS EventDate, date_trunc('millisecond', LossDate) AS LossDate,
       CASE WHEN isnan(Loss) THEN NULL ELSE Loss END AS Loss, Region, Peril, Weight, LobId, LobName, LocationName, LocationId,
       CASE WHEN PeriodId IS NULL THEN 'no_period'
            WHEN Loss IS NULL OR isnan(Loss) THEN 'no_loss'
            WHEN Loss < 0 THEN 'negative_loss'
            WHEN LobId IS DISTINCT FROM (CASE LobName WHEN 'AGR' THEN 1 WHEN 'AUTO' THEN 2 WHEN 'COM' THEN 3 WHEN 'IND' THEN 4
                                                   WHEN 'SPER' THEN 5 WHEN 'FRST' THEN 6 WHEN 'GLH' THEN 7 END)
              OR LobName NOT IN ('AGR', 'AUTO', 'COM', 'IND', 'SPER', 'FRST', 'GLH') OR LobName IS NULL THEN 'unknown_lob'
       END AS Issue
FROM (SELECT 'GU' AS Perspective, * FROM gu_losses UNION ALL SELECT 'GR' AS Perspective, * FROM gr_losses)
