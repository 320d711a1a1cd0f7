"""Graph analyses of teams: cross-league ratings and grouping of related ids."""
