-- Distinct events per perspective and line name (exact count; the sketch is exact below 16,384).
SELECT Perspective, LobName, count(DISTINCT EventId) AS Events
FROM (SELECT 'GU' AS Perspective, * FROM gu_losses UNION ALL SELECT 'GR' AS Perspective, * FROM gr_losses)
GROUP BY ALL
