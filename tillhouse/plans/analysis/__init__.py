"""Customer, product and order analytics that go beyond simple aggregations."""
