"""Domain queries as pure functions of DataFrames."""
