"""Claims business rules, implemented as DataFrame transformations."""
