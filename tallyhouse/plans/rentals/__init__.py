"""Rental market pipelines: listing extraction, geocoding, and rent model training and serving."""
