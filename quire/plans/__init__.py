"""End-to-end workflows composed from sources and operators."""
