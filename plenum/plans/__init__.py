"""Composed analyses (``CompletenessPlan``), the stored, gated jobs and full runs, and reference SQL."""
