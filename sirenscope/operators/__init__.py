"""DataFrame operators: filters, versions, weather pairing, traffic joins, maps and sketches."""
