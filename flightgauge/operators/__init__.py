"""DataFrame -> DataFrame transforms, grouped by theme."""
