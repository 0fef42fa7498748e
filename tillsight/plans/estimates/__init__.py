"""Approximate metrics with error bounds, computed from sketches and samples at far lower cost than exact results."""
