"""Building blocks that keep task sizes balanced and bounded regardless of data volume or skew."""
