-- Loss rows whose location id matches no LOCNUM.
SELECT Perspective, LocationId, count(*) AS Rows, sum(CASE WHEN isnan(Loss) THEN NULL ELSE Loss END) AS Loss
FROM (SELECT 'GU' AS Perspective, LocationId, Loss FROM gu_losses UNION ALL SELECT 'GR', LocationId, Loss FROM gr_losses)
WHERE LocationId IS NOT NULL AND LocationId NOT IN (SELECT LOCNUM FROM locations WHERE LOCNUM IS NOT NULL)
GROUP BY Perspective, LocationId
