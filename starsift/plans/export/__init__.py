"""Export the stored tables to the cleaned review table used by all downstream analysis."""
