-- Windstorm loss per location and event over the location's windstorm value.
WITH l AS (
    SELECT LocationId, EventId, sum(CASE WHEN isnan(Loss) THEN NULL ELSE Loss END) AS Loss
    FROM gu_losses WHERE Peril = 'WS' AND LocationId IS NOT NULL GROUP BY ALL
), v AS (
    SELECT LOCNUM, max(coalesce(WSCV1VAL, 0) + coalesce(WSCV2VAL, 0) + coalesce(WSCV3VAL, 0)) AS TIV
    FROM locations WHERE LOCNUM IS NOT NULL GROUP BY LOCNUM
)
SELECT l.LocationId, l.EventId, l.Loss, v.TIV, CASE WHEN v.TIV IS NULL OR v.TIV = 0 THEN NULL ELSE l.Loss / v.TIV END AS Ratio
FROM l LEFT JOIN v ON v.LOCNUM = l.LocationId
