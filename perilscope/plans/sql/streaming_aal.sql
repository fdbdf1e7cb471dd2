-- Running ground-up AAL per line name once every row is processed.
SELECT LobName, coalesce(sum(CASE WHEN isnan(Loss) THEN NULL ELSE Loss END), 0) / 250000.0 AS AAL, count(*) AS Rows
FROM gu_losses GROUP BY LobName
