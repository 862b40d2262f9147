"""Domain-independent utilities for keeping cluster jobs balanced and restartable."""
