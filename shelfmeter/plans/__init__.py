"""Job entry points that validate arguments, read, transform and write data, and report results."""
