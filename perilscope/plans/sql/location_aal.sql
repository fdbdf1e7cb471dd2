-- AAL per location name on both perspectives.
SELECT LocationName,
       coalesce(sum(CASE WHEN p = 'GU' AND NOT isnan(Loss) THEN Loss END), 0) / 250000.0 AS AAL_GU,
       coalesce(sum(CASE WHEN p = 'GR' AND NOT isnan(Loss) THEN Loss END), 0) / 250000.0 AS AAL_GR
FROM (SELECT 'GU' AS p, LocationName, Loss FROM gu_losses UNION ALL SELECT 'GR' AS p, LocationName, Loss FROM gr_losses)
GROUP BY LocationName
