"""Jobs that update holdings, value them and compare them with the benchmark."""
