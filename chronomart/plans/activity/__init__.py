"""User activity: a daily cumulative table of all users, and the growth analytics built on it."""
