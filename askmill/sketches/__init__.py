"""Approximate aggregations using fixed-size, mergeable sketches, for metrics that are expensive to compute exactly."""
