"""The jobs as DataFrame plans: models, loads, cycles, reports, analytics."""
