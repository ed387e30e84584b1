"""Warehouse schema and table names used by downstream consumers."""

RAW_SCHEMA = "raw"
RAW_TABLE = "fleet_events"
EXTERNAL_RAW_TABLE = "fleet_events_external"

MART_SCHEMA = "analytics"
BUILD_MART = "fct_build_health"
TEST_MART = "fct_test_health"
TEST_HISTORY = "fct_test_health_history"
