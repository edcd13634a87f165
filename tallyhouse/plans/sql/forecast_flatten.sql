SELECT fetch_id, entry_no, location_id, fetched_at, forecast_date, day_temp, min_temp, max_temp
FROM ${sound_entries}
WHERE entry_no < 7
