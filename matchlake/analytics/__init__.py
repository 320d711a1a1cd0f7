"""League standings, team records and other analytics built on the silver tables."""
