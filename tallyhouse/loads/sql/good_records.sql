SELECT * EXCLUDE (reason) FROM ${parsed_records} WHERE reason IS NULL
