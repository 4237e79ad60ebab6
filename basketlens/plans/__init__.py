"""Jobs and reports over the tables of a data folder, each a function of (spark, folder)."""
