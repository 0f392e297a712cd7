"""Score prediction models and tools to evaluate, compare and explain them."""
