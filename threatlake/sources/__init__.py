"""Readers of landed feed tables: typing, validation, defaults and quarantine reasons."""
