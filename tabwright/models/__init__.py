"""Learners, fitted models and evaluation. Training is distributed; the driver collects only model-sized state."""
