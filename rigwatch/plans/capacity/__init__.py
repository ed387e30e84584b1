"""Capacity planning for the device farm: historical utilization and load forecasts."""
