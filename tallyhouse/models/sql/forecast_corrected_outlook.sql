SELECT location_id, entry_no AS lead_days, forecast_date, day_temp,
       CASE WHEN entry_no = 0 OR slope IS NULL THEN day_temp
            ELSE day_temp - (intercept + slope * entry_no) END AS corrected_day_temp
FROM ${newest_outlook}
LEFT JOIN ${forecast_bias_model} USING (location_id)
