"""Structured Streaming versions of the cleaning, counting and leaderboard jobs."""
