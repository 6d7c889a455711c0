"""Models for demand, travel times, stop order and route shapes."""
