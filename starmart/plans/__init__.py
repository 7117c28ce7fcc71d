"""Runnable plans: loading into the warehouse, publishing for the dashboard,
the nightly chain, and one job(spark, folder) function per query."""
