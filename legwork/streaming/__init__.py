"""Streaming jobs that update tables incrementally as booking rows and export files arrive."""
