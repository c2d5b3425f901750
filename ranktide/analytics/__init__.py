"""Reports on the fact table: channel rankings, rank changes and factors correlated with rank."""
