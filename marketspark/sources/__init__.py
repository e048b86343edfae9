"""Readers of landed data: service responses, downloaded bars, CSV exports, stored tables."""
