"""Column expressions for strict parsing, date keys, exact decimal arithmetic, text normalisation and distance."""
