"""Event sources: recorded tables, topics and replays of recorded traffic."""
