"""Gameplay analytics: scores, zones, sessions, games and retention."""
