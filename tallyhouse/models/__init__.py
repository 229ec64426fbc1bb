"""Models trained on the event log."""
