"""Readers for trip files and the zone lookup, and the relational sink."""
