SELECT userid, gross_revenue AS sum_amount
FROM ${gross_revenue_per_user}
ORDER BY gross_revenue DESC, userid NULLS LAST
LIMIT 10
