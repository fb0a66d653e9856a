"""Jobs: each reads the named tables of a data folder and returns its result DataFrame."""
