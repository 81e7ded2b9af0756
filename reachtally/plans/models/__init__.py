"""Models trained on the activity log: reply propensity, send timing and daily baselines."""
