"""Reusable DataFrame operators for dimensional modelling."""
