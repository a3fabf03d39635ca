"""Model scoring: predictions, recommendation lists, audiences and reports."""
