"""Readers and writers for tables, image folders, models, checkpoints and CSV exports."""
