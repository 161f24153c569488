"""Revenue reports on the orders dataset and on the published table."""
