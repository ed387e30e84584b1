"""Lake-to-mart pipeline: the raw table, staging views and refresh jobs."""
