"""Readers and writers of the input tables and stage hand-over files."""
