"""Inputs and outputs: the project tables and keyed logs."""
