"""Reading and writing tables: the raw extract, the BI series, CSV folders and
all-or-nothing publication of a run's tables."""
