"""Serving layer: live health, trends, the leaderboard and dashboard panels."""
