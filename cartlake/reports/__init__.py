"""Reports on the star schema. Inputs can be persisted tables or unmaterialized DataFrames."""
