"""Inputs: envelope tables, dimension files, saved positions and landed topics."""
