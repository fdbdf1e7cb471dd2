-- AAL per perspective and simulation sample, with the spread across samples.
WITH s AS (
    SELECT p.Perspective, p.Sample,
           coalesce(sum(CASE WHEN isnan(x.Loss) THEN NULL ELSE x.Loss END), 0) / 50000.0 AS AAL
    FROM (SELECT * FROM (VALUES ('GU'), ('GR')) a(Perspective), range(1, 6) r(Sample)) p
    LEFT JOIN (
        SELECT 'GU' AS Perspective, (PeriodId - 1) // 50000 + 1 AS Sample, Loss FROM gu_losses WHERE PeriodId BETWEEN 1 AND 250000
        UNION ALL
        SELECT 'GR' AS Perspective, (PeriodId - 1) // 50000 + 1 AS Sample, Loss FROM gr_losses WHERE PeriodId BETWEEN 1 AND 250000
    ) x ON x.Perspective = p.Perspective AND x.Sample = p.Sample
    GROUP BY p.Perspective, p.Sample
)
SELECT Perspective, CAST(Sample AS INTEGER) AS Sample, AAL,
       CASE WHEN avg(AAL) OVER (PARTITION BY Perspective) = 0 THEN NULL
            ELSE (max(AAL) OVER (PARTITION BY Perspective) - min(AAL) OVER (PARTITION BY Perspective))
                 / avg(AAL) OVER (PARTITION BY Perspective) END AS Spread
FROM s
