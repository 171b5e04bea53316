"""Layer jobs and the queries a warehouse user runs over them."""
