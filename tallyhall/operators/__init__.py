"""The brokerage's business logic, implemented as DataFrame transformations."""
