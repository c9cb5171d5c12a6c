"""Delay, loss and volume models trained on recorded traffic."""
