"""DataFrame-to-DataFrame operators on readings, window rows and the store."""
