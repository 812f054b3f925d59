"""Linear models trained on historical data to score recent hires, offers and requisitions."""
