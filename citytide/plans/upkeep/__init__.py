"""Jobs that build and maintain stored tables: the hourly facts and the profiles derived from them."""
