-- Ground-up loss per event occurrence and line.
SELECT EventId, PeriodId, date_trunc('millisecond', EventDate) AS EventDate, LobName,
       sum(CASE WHEN isnan(Loss) THEN NULL ELSE Loss END) AS Sum_Loss
FROM gu_losses GROUP BY ALL
