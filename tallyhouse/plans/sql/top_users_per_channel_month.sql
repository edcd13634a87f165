WITH spenders AS (
    SELECT year_month, channel, userid, coalesce(sum(amount), 0)::BIGINT AS gross_revenue
    FROM ${logged_payments}
    WHERE userid IS NOT NULL AND channel IS NOT NULL AND ts IS NOT NULL AND refunded IS NOT NULL
    GROUP BY year_month, channel, userid
)
SELECT year_month, channel, (row_number() OVER best_first)::INTEGER AS user_rank,
       userid, gross_revenue
FROM spenders
WINDOW best_first AS (PARTITION BY year_month, channel ORDER BY gross_revenue DESC, userid)
QUALIFY user_rank <= 10
