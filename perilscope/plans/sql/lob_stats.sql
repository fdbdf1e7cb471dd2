-- AAL per perspective and line name as written, placeholder Std and CV.
SELECT Perspective, coalesce(sum(CASE WHEN isnan(Loss) THEN NULL ELSE Loss END), 0) / 250000.0 AS AAL,
       CAST(NULL AS DOUBLE) AS Std, CAST(NULL AS DOUBLE) AS CV,
       CAST(CASE LobName WHEN 'AGR' THEN 1 WHEN 'AUTO' THEN 2 WHEN 'COM' THEN 3 WHEN 'IND' THEN 4
                         WHEN 'SPER' THEN 5 WHEN 'FRST' THEN 6 WHEN 'GLH' THEN 7 END AS DECIMAL(38, 0)) AS LobId,
       LobName
FROM (SELECT 'GU' AS Perspective, * FROM gu_losses UNION ALL SELECT 'GR' AS Perspective, * FROM gr_losses)
GROUP BY Perspective, LobName
