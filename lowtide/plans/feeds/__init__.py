"""Jobs that clean raw price feeds into bars and report invalid or missing data."""
