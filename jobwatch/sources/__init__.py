"""Readers of the scheduler tables and writers of published reports."""
