"""Readers and writers for declared tables, text lines, line formats and reports."""
