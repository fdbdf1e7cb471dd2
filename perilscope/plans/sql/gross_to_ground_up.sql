-- Gross over ground-up AAL per line name.
WITH a AS (
    SELECT LobName,
           coalesce(sum(CASE WHEN p = 'GU' AND NOT isnan(Loss) THEN Loss END), 0) / 250000.0 AS AAL_GU,
           coalesce(sum(CASE WHEN p = 'GR' AND NOT isnan(Loss) THEN Loss END), 0) / 250000.0 AS AAL_GR
    FROM (SELECT 'GU' AS p, LobName, Loss FROM gu_losses UNION ALL SELECT 'GR' AS p, LobName, Loss FROM gr_losses)
    GROUP BY LobName
)
SELECT LobName, AAL_GU, AAL_GR, CASE WHEN AAL_GU = 0 THEN NULL ELSE AAL_GR / AAL_GU END AS Ratio FROM a
