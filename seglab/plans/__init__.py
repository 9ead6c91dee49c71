"""Jobs over the property, sales, shopper and flower tables, built from the operators."""
