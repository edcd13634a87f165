-- All entries of the fetches that have at least seven, each of them complete.
WITH entries AS MATERIALIZED (
    SELECT * FROM ${response_entries}
    WINDOW whole_fetch AS (PARTITION BY fetch_id)
    QUALIFY count(*) OVER whole_fetch >= 7 AND bool_and((
        dt BETWEEN -62135596800 AND 253402300799
        AND isfinite(day_temp) AND isfinite(min_temp) AND isfinite(max_temp)
    ) IS TRUE) OVER whole_fetch
)
SELECT *, make_timestamp(dt * 1000000)::DATE AS forecast_date FROM entries
