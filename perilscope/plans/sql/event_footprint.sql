-- Rows, locations, lines, dates and loss per event.
SELECT EventId, count(*) AS Rows, count(DISTINCT LocationName) AS Locations, count(DISTINCT LobName) AS Lines,
       count(DISTINCT date_trunc('millisecond', EventDate)) AS Dates, sum(CASE WHEN isnan(Loss) THEN NULL ELSE Loss END) AS Loss
FROM gu_losses GROUP BY EventId
