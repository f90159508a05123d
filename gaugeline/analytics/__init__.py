"""Reports and models for monitoring deliveries and stored observations."""
