"""Jobs that build stored tables from the sources and keep them up to date."""
