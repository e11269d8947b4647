"""DataFrame-to-DataFrame operators; none of them collects to the driver."""
