"""Jobs that screen for dips, both market-wide and within each portfolio's ticker list."""
