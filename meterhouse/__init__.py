"""Meterhouse: a warehouse for metered taxi trips, built with PySpark.

Monthly trip files are ingested, transformed through bronze, silver and gold layers into a star
schema, validated, and used for reporting. ``meterhouse.plans.elt.run_elt`` runs the full pipeline.
"""
