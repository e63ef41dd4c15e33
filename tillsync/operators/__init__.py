"""DataFrame operators, one module per part of the receipt pipeline."""
