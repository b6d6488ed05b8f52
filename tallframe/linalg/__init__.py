"""Distributed matrices in tall dense, sparse row-block and coordinate (COO) formats."""
