"""Stream-fed maintenance of game statistics, games and team win rates."""
