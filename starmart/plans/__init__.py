"""Retail warehouse plans: contracts, staging, history, facts, model and reports."""
