"""Standalone cleaning and load steps, for inspecting each step's effect on a feed."""
