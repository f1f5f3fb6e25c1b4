"""Outbreak classification with MLlib: split, weights, preprocessing, forest, bundles."""
