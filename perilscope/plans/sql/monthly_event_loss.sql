-- Loss, rows and distinct events per UTC calendar month of the event and peril.
SELECT CAST(month(EventDate AT TIME ZONE 'UTC') AS INTEGER) AS Month, Peril, count(DISTINCT EventId) AS Events, count(*) AS Rows,
       sum(CASE WHEN isnan(Loss) THEN NULL ELSE Loss END) AS Loss,
       sum(CASE WHEN isnan(Loss) THEN NULL ELSE Loss END) / 250000.0 AS AnnualLoss
FROM gu_losses GROUP BY 1, 2
