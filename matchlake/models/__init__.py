"""Models trained on stored match results: goals, outcomes, season points and team profiles."""
