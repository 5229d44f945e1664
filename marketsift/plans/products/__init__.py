"""Pet-food offers: extraction, cleaning, price reports and data profiling."""
