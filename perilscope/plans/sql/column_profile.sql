-- Rows and non-null values per column of both loss tables (NaN counts as missing).
WITH g AS (
    SELECT count(*) AS n, count(PeriodId) AS c1, count(EventId) AS c2, count(EventDate) AS c3, count(LossDate) AS c4,
           count(CASE WHEN NOT isnan(Loss) THEN 1 END) AS c5, count(Region) AS c6, count(Peril) AS c7,
           count(CASE WHEN NOT isnan(Weight) THEN 1 END) AS c8, count(LobId) AS c9, count(LobName) AS c10,
           count(LocationName) AS c11, count(LocationId) AS c12
    FROM gu_losses
), r AS (
    SELECT count(*) AS n, count(PeriodId) AS c1, count(EventId) AS c2, count(EventDate) AS c3, count(LossDate) AS c4,
           count(CASE WHEN NOT isnan(Loss) THEN 1 END) AS c5, count(Region) AS c6, count(Peril) AS c7,
           count(CASE WHEN NOT isnan(Weight) THEN 1 END) AS c8, count(LobId) AS c9, count(LobName) AS c10,
           count(LocationName) AS c11, count(LocationId) AS c12
    FROM gr_losses
), both_ AS (SELECT 'gu_losses' AS TableName, * FROM g UNION ALL SELECT 'gr_losses', * FROM r)
SELECT TableName, ColumnName, n AS Rows, NonNull, n - NonNull AS Nulls FROM both_,
LATERAL (VALUES ('PeriodId', c1), ('EventId', c2), ('EventDate', c3), ('LossDate', c4), ('Loss', c5), ('Region', c6),
                ('Peril', c7), ('Weight', c8), ('LobId', c9), ('LobName', c10), ('LocationName', c11), ('LocationId', c12)) AS v(ColumnName, NonNull)
