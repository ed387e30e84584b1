"""Jobs for the broker's message log: replays to and from the log, and delivery audits."""
