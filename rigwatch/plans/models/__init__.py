"""Models fitted to the device farm's history. Predictive models train only on data before the scoring period."""
