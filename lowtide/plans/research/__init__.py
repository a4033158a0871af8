"""Research jobs that analyze historical signal outcomes, threshold performance and ticker correlation."""
