"""DataFrame-to-DataFrame operators on readings, windows and registers."""
