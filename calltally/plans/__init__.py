"""Business logic as DataFrame transformations. Persistence is handled by ``jobs``."""
