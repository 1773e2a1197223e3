"""Column expressions shared by batch and streaming jobs."""

from dockflow.functions import classify, geo, measures, time

__all__ = ["classify", "geo", "measures", "time"]
