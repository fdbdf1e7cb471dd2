-- AAL per perspective, peril and region as written.
SELECT Perspective, Peril, Region, coalesce(sum(CASE WHEN isnan(Loss) THEN NULL ELSE Loss END), 0) / 250000.0 AS AAL
FROM (SELECT 'GU' AS Perspective, * FROM gu_losses UNION ALL SELECT 'GR' AS Perspective, * FROM gr_losses)
GROUP BY ALL
