"""End-to-end jobs per domain."""
