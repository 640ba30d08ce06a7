"""The property graph of games, players and teams, and the player-to-player network."""
