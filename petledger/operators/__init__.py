"""DataFrame -> DataFrame operators: cleaning, star schema, merging, auditing, inventory."""
