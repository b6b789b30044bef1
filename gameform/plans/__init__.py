"""Composed jobs: feature build, models, exploration, reports and refreshes."""
