SELECT file_id, record_no, reason FROM ${parsed_records} WHERE reason IS NOT NULL
