"""Structured Streaming jobs: fraud rules with keyed state, the alert
pipeline, alarms over tumbling windows and first tile discoveries."""
