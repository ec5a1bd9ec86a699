"""Generic column expressions and DataFrame helpers with no game-specific logic."""
