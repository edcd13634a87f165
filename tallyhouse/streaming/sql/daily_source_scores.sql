SELECT date, responses, nps_score FROM ${daily_scores} WHERE origin = 'source'
