"""Models trained on session, NPS answer and forecast data."""
