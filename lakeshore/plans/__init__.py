"""The banking-lakehouse jobs: each takes (spark, folder of landed tables) and returns a DataFrame."""
