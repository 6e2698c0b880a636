"""Models fitted to runs and judgments."""
