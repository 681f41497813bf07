"""Readers for the change topic, saved API responses and the target table."""
