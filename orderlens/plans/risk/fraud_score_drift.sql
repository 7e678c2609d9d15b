WITH binned AS (
    SELECT date_trunc('month', processed_at)::DATE AS payment_month,
           least(greatest(floor(score * 10), 0), 9) AS bin, count(*) AS n
    FROM payments
    WHERE score IS NOT NULL AND processed_at IS NOT NULL
    GROUP BY ALL
), cells AS (
    SELECT payment_month, bin, coalesce(n, 0) AS in_month,
           coalesce(sum(n) FILTER (year(payment_month) = 2024) OVER (PARTITION BY bin), 0) AS usual
    FROM (SELECT DISTINCT payment_month, unnest(range(10)) AS bin FROM binned)
    LEFT JOIN binned USING (payment_month, bin)
), shares AS (
    SELECT *, (in_month + 1) / (sum(in_month) OVER (PARTITION BY payment_month) + 10) AS p,
           (usual + 1) / (sum(usual) OVER (PARTITION BY payment_month) + 10) AS q
    FROM cells
)
SELECT payment_month, sum(in_month)::BIGINT AS payment_count,
       sum((p - q) * ln(p / q)) AS stability_index
FROM shares
GROUP BY ALL
