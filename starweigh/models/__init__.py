"""Rating prediction models, with utilities for tuning and evaluation."""
