"""Dashboard metrics for the fleet, stops, passenger demand and network."""
