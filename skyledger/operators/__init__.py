"""DataFrame operators shared across jobs. Each documents how it handles key skew."""
