"""Statistical estimates: sketch-based approximations and NPS adjustments."""
