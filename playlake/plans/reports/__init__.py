"""The standard report and the leaderboards."""
