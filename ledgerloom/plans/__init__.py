"""Whole jobs: feed loads, the silver join, reports, change capture and models."""
