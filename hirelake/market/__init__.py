"""Job market analytics: trends, pay, locations, skills and employers."""
