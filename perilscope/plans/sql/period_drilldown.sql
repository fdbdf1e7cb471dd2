-- Events of period 183417 by event date and line.
SELECT EventId, date_trunc('millisecond', EventDate) AS EventDate, LobName,
       sum(CASE WHEN isnan(Loss) THEN NULL ELSE Loss END) AS Loss,
       count(DISTINCT LocationName) AS Locations, count(*) AS Rows
FROM gu_losses WHERE PeriodId = 183417 GROUP BY ALL
