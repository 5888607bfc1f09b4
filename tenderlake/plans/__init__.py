"""Batch jobs. They take their inputs, targets and parameters as arguments."""
