SELECT year_month, channel,
       coalesce(sum(amount) FILTER (refunded IS NOT NULL), 0)::BIGINT AS gross_revenue,
       coalesce(sum(amount) FILTER (NOT refunded), 0)::BIGINT AS net_revenue,
       (gross_revenue - net_revenue) / nullif(gross_revenue, 0) AS refund_share
FROM ${logged_payments}
GROUP BY year_month, channel
