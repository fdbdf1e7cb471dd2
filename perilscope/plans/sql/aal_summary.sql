-- Ground-up AAL by line name as written.
SELECT LobName, coalesce(sum(CASE WHEN isnan(Loss) THEN NULL ELSE Loss END), 0) / 50000.0 / 5 AS AAL
FROM gu_losses GROUP BY LobName
