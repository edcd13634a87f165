SELECT id, created_at, score, userid, feedback FROM ${good_records}
