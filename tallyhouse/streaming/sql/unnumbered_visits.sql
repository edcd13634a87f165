SELECT * EXCLUDE (visit_no) FROM ${user_visits}
