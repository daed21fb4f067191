"""Whole queries: functions of ``(spark, root)`` returning a DataFrame."""
