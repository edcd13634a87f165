SELECT fetch_id, entry_no, dt,
       forecast_date AS utc_date,
       timezone('Asia/Seoul', to_timestamp(dt))::DATE AS zone_date,
       CASE WHEN utc_offset BETWEEN -64800 AND 64800
            THEN make_timestamp((dt + utc_offset) * 1000000)::DATE END AS place_date
FROM ${sound_entries}
