"""Road-safety analyses: where, when and why accidents happen."""
