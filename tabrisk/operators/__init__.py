"""DataFrame-to-DataFrame operators for preparing, profiling and evaluating labelled tables."""
