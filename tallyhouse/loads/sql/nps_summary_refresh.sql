SELECT date, nps_score FROM ${daily_scores} WHERE origin = 'source'
