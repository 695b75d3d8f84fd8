"""Training, validation, tuning and scoring for the three models and their blend."""
