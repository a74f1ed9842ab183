"""Relation definitions for the trip warehouse, and the jobs that build and update them."""
