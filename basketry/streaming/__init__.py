"""Structured Streaming versions of the live monitors: windowed alerts, per-model state,
horizon-bounded attribution and live per-arm experiment metrics."""
