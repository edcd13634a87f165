WITH ranked AS (
    SELECT gross_revenue AS revenue,
           100 * (row_number() OVER (ORDER BY gross_revenue DESC) - 1)
               // count(*) OVER () + 1 AS band
    FROM ${gross_revenue_per_user}
    WHERE userid IS NOT NULL
)
SELECT band::INTEGER AS band,
       count(*) AS users,
       sum(revenue)::BIGINT AS gross_revenue,
       min(revenue) AS least_revenue,
       sum(sum(revenue)) OVER (ORDER BY band)
           / nullif(sum(sum(revenue)) OVER (), 0) AS cumulative_share
FROM ranked
GROUP BY band
