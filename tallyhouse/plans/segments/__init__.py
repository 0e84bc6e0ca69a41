"""Spend profiling and segmentation of wholesale customers."""
