WITH terms AS (
    SELECT DISTINCT * FROM policy_terms WHERE TermsYear IN (2024, 2025)
), gross AS (
    SELECT t.TermsYear, l.EventId, l.PeriodId, date_trunc('millisecond', l.EventDate) AS EventDate,
           least(greatest(l.Loss - coalesce(t.Deductible, 0), 0), coalesce(t.LimitAmount, 'inf'::DOUBLE)) * coalesce(t.Share, 1) AS Loss
    FROM gu_losses l JOIN terms t ON t.LOCNUM = l.LocationId
    WHERE l.Loss IS NOT NULL AND NOT isnan(l.Loss)
), events AS (
    SELECT TermsYear, EventId, PeriodId, EventDate, sum(Loss) AS Loss FROM gross WHERE PeriodId IS NOT NULL GROUP BY ALL
), curves AS (
    SELECT TermsYear, 'OEP' AS EPType, PeriodId, max(Loss) AS Loss FROM events GROUP BY ALL
    UNION ALL
    SELECT TermsYear, 'AEP', PeriodId, sum(Loss) FROM events GROUP BY ALL
), ranked AS (
    SELECT TermsYear, EPType, Loss, row_number() OVER (PARTITION BY TermsYear, EPType ORDER BY Loss DESC) AS k FROM curves
), near AS (
    SELECT r.*, 250000.0::DOUBLE / k AS ReturnPeriod,
           row_number() OVER (PARTITION BY TermsYear, EPType, target ORDER BY abs(250000.0::DOUBLE / k - target), k) AS n
    FROM ranked r, (SELECT unnest([10000, 5000, 1000, 500, 250, 200, 100, 50, 25, 10, 5, 2]) AS target)
)
SELECT TermsYear, EPType, Loss, ReturnPeriod FROM near WHERE n = 1
UNION ALL
SELECT TermsYear, 'AAL', sum(Loss) / 250000, NULL FROM gross GROUP BY TermsYear
