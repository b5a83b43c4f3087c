"""Readers of the input tables and writers of snapshots, messages and readings."""
