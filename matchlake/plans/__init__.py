"""Composed jobs: the layered pipeline and every query over the stored input tables."""
