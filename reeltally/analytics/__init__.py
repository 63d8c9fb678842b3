"""Reports on cleaned films and votes: rankings, genres, activity over time, users and approximate aggregates."""
