"""Machine learning jobs that train on orders and reviews and persist their models, results and quality reports."""
