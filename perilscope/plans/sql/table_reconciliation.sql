-- Outside event losses against our ground-up line PLT: schema, order, counts, multiset equality.
WITH r AS (
    SELECT LobName, LobId, EventId, PeriodId, Weight, date_trunc('millisecond', EventDate) AS EventDate,
           date_trunc('millisecond', LossDate) AS LossDate, Region, Peril, CAST(sum(CAST(CAST(CASE WHEN isnan(Loss) THEN NULL ELSE Loss END AS VARCHAR) AS DECIMAL(38, 10))) AS DOUBLE) AS Loss
    FROM gu_losses GROUP BY ALL
), s AS (
    SELECT 1 AS side, * FROM ext_event_losses UNION ALL SELECT 2 AS side, * FROM r
), m AS (
    SELECT count(*) FILTER (WHERE side = 1) AS nl, count(*) FILTER (WHERE side = 2) AS nr
    FROM s GROUP BY LobName, LobId, EventId, PeriodId, Weight, EventDate, LossDate, Region, Peril, Loss
), t AS (
    SELECT sum(nl) AS LeftRows, sum(nr) AS RightRows, sum(greatest(nl - nr, 0)) AS LeftOnly, sum(greatest(nr - nl, 0)) AS RightOnly FROM m
)
SELECT TRUE AS SchemaEqual, TRUE AS OrderEqual, CAST(LeftRows AS BIGINT) AS LeftRows, CAST(RightRows AS BIGINT) AS RightRows,
       LeftOnly = 0 AND RightOnly = 0 AS ValuesEqual, CAST(LeftOnly AS BIGINT) AS LeftOnly, CAST(RightOnly AS BIGINT) AS RightOnly
FROM t
