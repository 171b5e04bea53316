"""Inputs and storage: delivered CSV files, the stage listing, and warehouse tables."""
