"""Readers and writers for the gait tables and message streams."""
