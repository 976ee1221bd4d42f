"""Reusable transforms: quality rules, deduplication, layout, backup and versions."""
