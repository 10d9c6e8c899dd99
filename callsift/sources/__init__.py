"""Where rows come from: landing directories and the Parquet tables of a data folder."""
