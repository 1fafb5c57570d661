"""Job entry points that validate arguments, run operators and write the results."""
