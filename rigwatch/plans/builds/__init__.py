"""Build analytics by device, branch and commit, and by queue time and duration."""
