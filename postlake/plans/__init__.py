"""Jobs and named reports: operators composed over input tables and output folders."""
