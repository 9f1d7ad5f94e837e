"""Reusable DataFrame operators: joins, intervals, timelines, storage, graph components."""
