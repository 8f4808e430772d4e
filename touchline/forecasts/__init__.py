"""Goal, result and title forecasts for men's tournaments, each based only on earlier matches."""
