"""Analyses of test runs: outcomes, flakiness, durations and suites that fail together."""
