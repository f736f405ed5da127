"""Column expressions shared by the models. Each returns a ``Column`` and does no I/O."""
