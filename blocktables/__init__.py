"""Typed per-event-type tables from a chain's self-describing event log, on Spark."""
