-- Portfolio AAL per perspective, 0 for an empty table.
SELECT p.Perspective, coalesce(sum(CASE WHEN isnan(x.Loss) THEN NULL ELSE x.Loss END), 0) / 250000.0 AS AAL,
       CAST(NULL AS DOUBLE) AS Std, CAST(NULL AS DOUBLE) AS CV
FROM (VALUES ('GU'), ('GR')) AS p(Perspective)
LEFT JOIN (SELECT 'GU' AS Perspective, Loss FROM gu_losses UNION ALL SELECT 'GR' AS Perspective, Loss FROM gr_losses) x
  ON x.Perspective = p.Perspective
GROUP BY p.Perspective
