"""Continuous staging of lease exports as files arrive."""
