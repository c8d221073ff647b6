"""Jobs: each reads input tables from a folder and returns the result DataFrame."""
