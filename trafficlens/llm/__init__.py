"""Preparation of training text: archives, extraction, filters, duplicates, scoring and packing."""
