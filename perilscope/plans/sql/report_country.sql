-- Countries of the loss data with row counts and shares per perspective.
WITH c AS (
    SELECT Perspective, split_part(LocationName, '_', 1) AS Country, count(*) AS Rows
    FROM (SELECT 'GU' AS Perspective, LocationName FROM gu_losses UNION ALL SELECT 'GR', LocationName FROM gr_losses)
    GROUP BY ALL
)
SELECT Perspective, Country, Rows, Rows / sum(Rows) OVER (PARTITION BY Perspective) AS Share FROM c
