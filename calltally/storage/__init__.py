"""Storage layer: warehouse tables and shared scratch space for intermediate results."""
