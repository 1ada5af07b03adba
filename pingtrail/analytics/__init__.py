"""Reports on the fleet and its data, implemented as DataFrame transformations."""
