"""Models trained on bookings and spend. Predictive models are evaluated on a time-based holdout."""
