"""Readers for the lake, the broker's messages and the warehouse tables."""
