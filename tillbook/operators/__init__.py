"""Business logic, implemented as DataFrame transformations that do not write output."""
