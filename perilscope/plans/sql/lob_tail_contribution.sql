-- Each line's share of the portfolio's worst aggregate years (TVaR allocation) at 1000, 250 and 100 years.
WITH lp AS (
    SELECT PeriodId, LobName, sum(CASE WHEN isnan(Loss) THEN NULL ELSE Loss END) AS LineLoss
    FROM gu_losses WHERE PeriodId IS NOT NULL GROUP BY ALL
), pp AS (
    SELECT PeriodId, sum(LineLoss) AS PortLoss FROM lp GROUP BY PeriodId
), rk AS (
    SELECT *, row_number() OVER (ORDER BY PortLoss DESC NULLS LAST, PeriodId) AS rnk FROM pp
), t AS (
    SELECT * FROM (VALUES (1000.0, 250), (250.0, 1000), (100.0, 2500)) v(ReturnPeriod, k)
), sel AS (
    SELECT t.ReturnPeriod, t.k, rk.PeriodId, rk.PortLoss FROM rk JOIN t ON rk.rnk <= t.k
), tv AS (
    SELECT ReturnPeriod, coalesce(sum(PortLoss), 0) / any_value(k) AS PortfolioTVaR FROM sel GROUP BY ReturnPeriod
), c AS (
    SELECT s.ReturnPeriod, lp.LobName, sum(lp.LineLoss) / any_value(s.k) AS Contribution
    FROM sel s JOIN lp ON lp.PeriodId = s.PeriodId GROUP BY ALL
)
SELECT c.ReturnPeriod, c.LobName, c.Contribution, tv.PortfolioTVaR FROM c JOIN tv USING (ReturnPeriod) WHERE c.Contribution IS NOT NULL
