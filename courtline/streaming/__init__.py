"""Continuous loads: result files picked up as they land, each loaded once, surviving restarts."""
