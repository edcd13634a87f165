SELECT year_month, channel, unique_users, paid_users, conversion_rate, gross_revenue, net_revenue
FROM ${channel_monthly_users}
JOIN ${channel_monthly_revenue} USING (year_month, channel)
SEMI JOIN (SELECT * FROM ${logged_payments} WHERE paid) USING (year_month, channel)
